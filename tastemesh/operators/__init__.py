"""Transformations from ratings to similarities, predictions and recommendations."""
