"""Structured Streaming jobs over the probability log and arriving cohort files."""
