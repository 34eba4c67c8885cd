"""The weekly reports on videos, tags and categories."""
