"""Synthetic library datasets and reference implementations for computing expected job results."""
