"""Device temperature telemetry: filters, tables, windowed aggregations, data quality audits and models."""
