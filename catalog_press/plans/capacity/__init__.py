"""Capacity reports covering catalog size, ownership and growth."""
