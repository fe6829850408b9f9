"""Restartable jobs over catalogue files that keep arriving (Structured Streaming)."""
