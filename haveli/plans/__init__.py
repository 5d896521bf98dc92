"""Runnable jobs: load source tables, run operators, store results."""
