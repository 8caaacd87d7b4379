"""Audience analyses beyond the standard reports: trends, account and title metrics, and viewing paths."""
