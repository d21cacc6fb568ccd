"""Reusable keyed operators: ordered selection, keyed writes and bounded windows."""
