"""Idempotent merges into stored tables. Replaying a merge, fully or partially, has no effect."""
