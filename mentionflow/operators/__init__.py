"""DataFrame -> DataFrame analytics over posts and the mention graph."""
