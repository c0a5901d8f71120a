"""Grocery basket pipelines that predict which products a user will reorder in their next order."""
