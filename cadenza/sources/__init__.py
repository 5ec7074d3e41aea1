"""Input readers (source tables, NDJSON delivery files) and the versioned
catalog store."""
