"""Readers for raw inputs, and readers and writers for stored tables."""
