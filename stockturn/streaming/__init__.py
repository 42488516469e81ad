"""Structured Streaming jobs that update warehouse tables exactly once, even across restarts."""
