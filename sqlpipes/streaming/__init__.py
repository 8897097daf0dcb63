"""Structured Streaming jobs: bounded replays, keyed sinks, state and restarts."""
