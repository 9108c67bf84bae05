"""Batch jobs: read inputs once, write their results, and report what they wrote."""
