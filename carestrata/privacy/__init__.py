"""Detect and redact PII in text, and measure the re-identification risk of summaries.

Detection relies on patterns, word lists and supplied models. It reduces exposure, but does not by
itself constitute legal de-identification.
"""
