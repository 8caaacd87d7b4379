"""Viewing analytics for a video service, built on a star schema in Spark."""

from viewmart.session import build_session
from viewmart.sources.store import StarStore, open_star
from viewmart.star import Star

__all__ = ["Star", "StarStore", "build_session", "open_star"]
