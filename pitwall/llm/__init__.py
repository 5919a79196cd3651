"""Operators for preparing large text corpora: deduplication, scoring, tokenising, scanning."""
