"""Readers of landed and stored tables, and the stores jobs write to."""
