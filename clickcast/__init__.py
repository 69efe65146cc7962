"""Behavioural features and purchase-propensity scores from click logs, built on Spark."""

__version__ = "0.1.0"
