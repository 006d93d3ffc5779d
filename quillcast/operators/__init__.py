"""Reusable DataFrame operators, each keyed by series columns and a time column."""
