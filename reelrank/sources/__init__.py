"""Data sources and sinks: input tables, delivery files, stored tables and scratch storage."""
