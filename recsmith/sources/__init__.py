"""Readers and parsers for the input tables and raw logs."""
