"""Tests for the text operators. All text generated by these tests is synthetic."""
