"""Structured Streaming jobs that keep per-account signals current as source files arrive."""
