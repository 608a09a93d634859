"""Structured Streaming jobs that incrementally update tables as daily files arrive."""
