"""Gold layer: a star schema of SCD Type 2 dimensions and facts with stable surrogate keys."""
