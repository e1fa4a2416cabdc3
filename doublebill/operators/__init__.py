"""Reusable DataFrame transformations for the co-rating jobs."""
