"""Approximate analytics: sketches, predictions and outlier detection."""
