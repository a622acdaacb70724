"""Structured Streaming flows: continuous ingest, visit debounce, live roll-ups."""
