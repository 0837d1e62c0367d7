"""Insider holdings and trading gains by company."""
