"""Models trained on the addresses that callers confirmed after a search."""
