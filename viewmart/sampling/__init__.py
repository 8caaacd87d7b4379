"""Sampling weights for the dimension tables, and reproducible weighted sampling."""
