"""Streaming jobs that update tables incrementally as feed files arrive."""
