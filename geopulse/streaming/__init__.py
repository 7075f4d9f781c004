"""Structured Streaming jobs over capture files arriving in a landing folder."""
