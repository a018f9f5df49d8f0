"""Catalog tables: partitioned loads, bucketing, partition and schema changes, versioned replacement."""
