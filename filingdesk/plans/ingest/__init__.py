"""Parsing of saved pages into listing rows and typed trades, with reports on dropped records."""
