"""Tests for the lending jobs."""
