"""End-to-end jobs. Each is a plain function that any workflow scheduler can call."""
