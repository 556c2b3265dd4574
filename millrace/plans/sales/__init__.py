"""Shop sales pipelines: till feed ingestion, table-to-topic export and summary aggregation."""
