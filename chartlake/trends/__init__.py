"""Lookup, keyed storage and analysis of hourly search interest for tags."""
