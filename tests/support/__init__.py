"""Test data builders and helpers for comparing results."""
