"""Master table maintenance: deduplication, data quality checks and pipeline health monitoring."""
