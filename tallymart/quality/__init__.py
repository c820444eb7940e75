"""Data quality checks. Each accepts a loaded `Warehouse` or a directory of extracts."""
