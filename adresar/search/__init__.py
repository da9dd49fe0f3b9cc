"""Address search for a single query or a batch of requests."""
