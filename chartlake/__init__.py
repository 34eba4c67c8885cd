"""Spark jobs and reports over the history of a video site's "most popular" chart."""

__version__ = "0.1.0"
