"""Readers for the race tables and raw JSON documents, and table writers."""
