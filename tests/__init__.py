"""Tests for the tastegraph library."""
