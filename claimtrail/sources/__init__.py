"""Readers for claim files, and utilities for writing and updating derived tables."""
