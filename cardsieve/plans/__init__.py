"""Batch jobs that process an input DataFrame and write the results."""
