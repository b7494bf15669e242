"""PII detection and redaction using only built-in Spark functions.

High-recall regexes generate candidate spans, which may overlap. Gradient-boosted trees score each
candidate on its format and context, and a per-kind threshold, calibrated on held-out examples,
selects the spans to redact.
"""
