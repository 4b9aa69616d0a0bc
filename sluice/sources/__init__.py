"""Readers: input tables, the message bus and every archive layout."""
