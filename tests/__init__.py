"""Tests for the filingdesk package."""
