"""Vectorized array kernels that the operators run inside Spark tasks."""
