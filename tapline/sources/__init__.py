"""Readers and writers: raw exports, rater lookups, CSV, stored tables."""
