"""Structured Streaming jobs: landed-file log sync and windowed active visitors."""
