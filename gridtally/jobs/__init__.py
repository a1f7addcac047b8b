"""Batch jobs that read from an input path and write reports or maintain stored tables."""
