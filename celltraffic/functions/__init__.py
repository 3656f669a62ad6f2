"""Column-level building blocks: message decoding and encoding, time buckets."""
