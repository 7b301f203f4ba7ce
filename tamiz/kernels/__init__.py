"""Numerical kernels that run on batches of rows inside Spark tasks."""
