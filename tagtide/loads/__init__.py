"""Idempotent batch jobs that update stored tables. Each is safe to rerun or retry after a failure."""
