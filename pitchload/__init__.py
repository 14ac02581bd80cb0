"""Spark jobs for athlete training-load analytics."""
