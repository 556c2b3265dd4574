"""Schema management: compatibility checks, reader/writer schema evolution, and schemaless JSON."""
