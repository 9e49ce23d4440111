"""Structured Streaming jobs over the rating feed and the request stream."""
