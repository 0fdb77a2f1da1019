"""Tests for lakeprep."""
