"""Batch jobs. Each takes its inputs and output folders as arguments and reports what it wrote."""
