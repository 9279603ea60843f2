"""Readers: the delivered tables, the raw JSON feeds and their typed staging."""
