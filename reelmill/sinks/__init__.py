"""Sinks for Parquet tables, relational databases and wide-column stores."""
