"""Structured Streaming jobs that keep audits, records and personal bests current."""
