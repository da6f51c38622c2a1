"""Test suite for platewise."""
