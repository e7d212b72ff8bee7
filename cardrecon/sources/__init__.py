"""Readers for statement files, rate cards and the input tables."""
