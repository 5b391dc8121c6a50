"""Relational operators that Spark has no single built-in for, composed from
DataFrame operations: binned range joins, skew-safe positions and prefix
scans, bounded top-k, salted aggregation and size-checked broadcasts."""
