"""Readers for the input tables and statement files, and writers for outputs."""
