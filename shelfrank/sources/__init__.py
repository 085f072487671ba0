"""Readers for a shop's input tables and writers for job results."""
