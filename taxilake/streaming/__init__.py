"""Structured Streaming jobs over arriving notices and raw trip rows."""
