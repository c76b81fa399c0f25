"""Readers and writers for input tables, text dumps, scripts, CSV reports and persisted tables."""
