"""Structured Streaming jobs that keep a target up to date, applying each micro-batch exactly once."""
