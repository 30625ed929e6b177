"""Tests for the corpus operators. All text, insults, addresses and credentials in these tests are synthetic."""
