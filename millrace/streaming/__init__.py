"""Running, stopping and resuming Structured Streaming jobs."""
