"""Reusable DataFrame operators the built-in API does not offer in one call."""
