"""Duplicate detection for question pairs."""
