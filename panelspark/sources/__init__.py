"""Readers, page decoding and sinks."""
