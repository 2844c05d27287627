"""Structured Streaming versions of the feed loads."""
