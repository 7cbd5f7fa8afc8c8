"""Structured Streaming jobs over the loan-activity feed."""
