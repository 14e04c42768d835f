"""Readers, writers and storage helpers for the utility's tables."""
