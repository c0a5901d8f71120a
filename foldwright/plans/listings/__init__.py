"""Classify rental listings by interest level: low, medium or high."""
