"""Structured Streaming jobs: delivery files merged into the catalog one file
per increment, and likes applied to the log, counter and top list."""
