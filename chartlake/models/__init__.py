"""Prediction and clustering models trained on chart history and stored search interest data."""
