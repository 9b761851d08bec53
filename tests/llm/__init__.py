"""Tests for the corpus operators. All generated texts, pages and credentials are synthetic."""
