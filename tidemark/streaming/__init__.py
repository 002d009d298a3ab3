"""Structured Streaming jobs: serving tables fed from change streams."""
