"""Column expressions: time, numbers, hashing, strict JSON and Avro."""
