"""Readers for landed inputs and stored tables, and connectors to outside systems."""
