"""Readers: project tables, raw text exports and change logs (batch or stream)."""
