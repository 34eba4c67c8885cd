"""Scheduled multi-step jobs that can be safely interrupted and rerun."""
