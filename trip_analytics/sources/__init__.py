"""Readers for the input tables and the stores the jobs write to."""
