"""Structured Streaming jobs: the scorer, the live monitors and the automated control loop."""
