"""Tests for the corpus operators. All texts, insults and credentials in them are synthetic."""
