"""Structured Streaming jobs that incrementally update logs, features, profiles and scores."""
