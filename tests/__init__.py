"""Tests for the library. Sample feeds are read from the directory set in TEST_DATA_DIR."""
