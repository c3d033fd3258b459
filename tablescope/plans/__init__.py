"""Composed analyses: the full automatic analysis of a table and its written report."""
