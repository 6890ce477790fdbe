"""Relational and statistical operators over long (key, date, value) tables."""
