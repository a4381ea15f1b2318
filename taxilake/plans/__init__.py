"""Whole jobs: the monthly load and its batch, merge and rerun forms, and per-job entry points."""
