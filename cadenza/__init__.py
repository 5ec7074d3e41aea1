"""cadenza: a Spark-native music catalog and like analytics engine.

It loads raw NDJSON track feeds, cleans and keys them, resolves artists,
albums and tracks, merges them into versioned Parquet catalog tables, and
answers album statistics and like analytics over those tables.
"""

__version__ = "0.1.0"
