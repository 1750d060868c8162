"""Structured Streaming versions of the jobs: replays, replay-safe sinks and keyed state."""
