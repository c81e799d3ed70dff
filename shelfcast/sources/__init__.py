"""Readers of the raw feeds and writers of the published documents."""
