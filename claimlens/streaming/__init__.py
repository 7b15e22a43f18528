"""Structured Streaming jobs over claims arriving in receipt order."""
