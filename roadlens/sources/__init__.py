"""Readers for the input tables and lines, stream replay, and output writers."""
