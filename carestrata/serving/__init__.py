"""Serving layer for the provider UI, computed in bulk over patient tables."""
