"""Data sources: landed tables, CSV exports and message logs."""
