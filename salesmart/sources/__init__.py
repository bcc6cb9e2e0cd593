"""Scans of stored responses, staged files and the scheduler's run records."""
