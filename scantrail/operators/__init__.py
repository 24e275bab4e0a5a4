"""DataFrame -> DataFrame operators: ingestion, staging, dimensions, facts,
metrics, quality checks and governance."""
