"""Structured Streaming jobs over the posting feed as its files arrive."""
