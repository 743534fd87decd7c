"""Raw source tables, and loaders for CSV files ingested as one row per line."""
