"""Table operators used by many plans."""
