"""Batch jobs, each parameterised by its input and output paths."""
