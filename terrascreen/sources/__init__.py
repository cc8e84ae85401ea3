"""Readers for the landed tables and file formats the jobs consume."""
