"""Readers, loaders and exporters of landed data."""
