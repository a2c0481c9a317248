"""Loyalty campaign key constraints, derived columns and offer reports."""
