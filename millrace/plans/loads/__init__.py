"""End-to-end loads that run the layers in order under a single load id."""
