"""Tests for the text operators, using brute-force references, round trips or held-out accuracy."""
