"""Structured Streaming jobs that incrementally update lake tables as rows and files arrive."""
