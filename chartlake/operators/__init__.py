"""DataFrame transformations that produce exact results even under heavy key skew."""
