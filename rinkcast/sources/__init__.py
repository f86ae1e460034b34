"""Readers and writers for the saved tables."""
