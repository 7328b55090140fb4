"""Absolute-error (L1) models, which MLlib lacks and which are more robust to price outliers."""
