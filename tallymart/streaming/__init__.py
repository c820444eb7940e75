"""Real-time pipeline: dashboard tiles and streaming jobs that incrementally update tables."""
