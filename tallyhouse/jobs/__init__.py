"""Batch jobs that connect report transformations to their sources and sinks."""
