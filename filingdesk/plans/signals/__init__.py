"""Signals that build on the daily reports: flows, streaks, clusters and price moves."""
