"""Entity resolution: match customer ids that belong to the same company."""
