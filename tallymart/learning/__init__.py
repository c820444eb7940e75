"""ML models trained on usage data. Each takes a loaded `Warehouse` or a directory of extracts."""
