"""Readers for the plant tables and signal lake, and writers for tables, views and databases."""
