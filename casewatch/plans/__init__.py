"""Whole jobs that read inputs, run several operators and write tables."""
