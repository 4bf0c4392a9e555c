"""Ingest JSON record streams with Spark and measure pipeline performance."""

from ingestlens.session import build_session, prepare, size_shuffles

__all__ = ["build_session", "prepare", "size_shuffles"]
