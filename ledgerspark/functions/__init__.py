"""Column-level helpers: the feed date rule, validity tests and money types."""
