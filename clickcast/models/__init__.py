"""Gradient-boosted purchase models on MLlib: training, validation, persistence and scoring."""
