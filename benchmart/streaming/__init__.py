"""Keeping results current while records arrive: Structured Streaming and incremental loads."""
