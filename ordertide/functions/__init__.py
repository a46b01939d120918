"""Column expressions: the order and message model, JSON parsing and encoding, MurmurHash2."""
