"""Totals, rankings and digest messages."""
