"""Incremental loads: mark-based extracts, file streams of landed trips and
tables kept current as deliveries land."""
