"""Structured Streaming jobs: continuous staging and live daily sales."""
