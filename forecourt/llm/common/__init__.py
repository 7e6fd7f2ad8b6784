"""Shared helpers for the text and vector operators."""
