"""Business reports on sales, receivables, inventory and purchasing."""
