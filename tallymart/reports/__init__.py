"""Business metric reports. Each takes a loaded `Warehouse` or a directory of extracts."""
