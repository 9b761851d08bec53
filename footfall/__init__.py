"""Footfall maintains per-user visit histories from batch and streaming page view data."""

__version__ = "0.1.0"
