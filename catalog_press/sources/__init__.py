"""Readers for the three snapshot tables and utilities for shared job storage."""
