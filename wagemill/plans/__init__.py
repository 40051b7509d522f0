"""Batch jobs that read sources, apply operators and write tables."""
