"""Readers of landed tables, JSON-lines history and message topics, and writers back to them."""
