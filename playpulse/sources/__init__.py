"""Readers and decoders: stored tables, raw request bodies and topic messages."""
