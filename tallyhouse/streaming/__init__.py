"""Structured Streaming jobs that incrementally update tables as files arrive, exactly once across restarts."""
