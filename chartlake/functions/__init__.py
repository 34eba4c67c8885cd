"""Column expressions composed of Spark built-ins. None of them raises on malformed strings."""
