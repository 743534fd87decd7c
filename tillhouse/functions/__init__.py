"""Column expressions for timestamps, numbers, JSON fields, lists, CSV lines and URLs."""
