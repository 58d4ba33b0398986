"""Tests for the weekglass library."""
