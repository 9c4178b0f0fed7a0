"""Tests for chartlake."""
