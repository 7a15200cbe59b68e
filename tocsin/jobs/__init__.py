"""Batch jobs. Each reads from a source path or DataFrame and is safe to rerun."""
