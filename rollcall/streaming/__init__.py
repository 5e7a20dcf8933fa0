"""Structured Streaming jobs over arriving daily status loads."""
