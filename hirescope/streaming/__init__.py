"""Continuous versions of the collect and count jobs."""
