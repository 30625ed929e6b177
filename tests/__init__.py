"""Tests for tallyloom."""
