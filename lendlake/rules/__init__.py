"""Lending rules as set-based transformations. Each accepts a batch of any size and does not publish its results."""
