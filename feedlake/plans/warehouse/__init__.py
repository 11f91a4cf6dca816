"""Lake-to-warehouse loading, downstream models and maintenance jobs."""
