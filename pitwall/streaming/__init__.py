"""Streaming loads, weekly delivery windows and delivery audits."""
