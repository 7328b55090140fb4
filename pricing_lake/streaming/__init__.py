"""Structured Streaming jobs that incrementally update the lake as files arrive."""
