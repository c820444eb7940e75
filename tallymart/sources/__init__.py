"""Data sources and storage: extracts, the source database and the warehouse."""
