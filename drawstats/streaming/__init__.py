"""Continuous jobs on Structured Streaming and the versioned result store they publish to."""
