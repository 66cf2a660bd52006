"""Readers for landing feeds, raw catalog tables and stored tables."""
