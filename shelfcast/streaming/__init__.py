"""Incremental and streaming maintenance of the order and forecast tables."""
