"""tidemark: a Spark-native market-data landing and analytics engine.

Captured API responses, delivered CSV files and change-store rows become
validated, content-addressed raw records; typed, deduplicated staging models
and marts are derived from the raw table with the DataFrame API.
"""

__all__ = ["session"]
