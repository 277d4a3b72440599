"""Batch job entry points that take paths, write results and return reports."""
