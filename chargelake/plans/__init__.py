"""Batch jobs that read stored tables, apply operators and write the result. All are safe to rerun."""
