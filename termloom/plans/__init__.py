"""End-to-end plans that compose operators to run a single search, a batch of searches, or a request log."""
