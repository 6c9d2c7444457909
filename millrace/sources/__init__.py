"""Feed readers: declared schemas, canonical mapping and JSON payloads."""
