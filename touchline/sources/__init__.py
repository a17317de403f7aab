"""Data sources and sinks: feeds, raw files, stored tables and scratch space."""
