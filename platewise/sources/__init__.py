"""Readers and writers for CSV exports, raw records, basket files and incrementally updated tables."""
