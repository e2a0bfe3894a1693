"""Readers for landing tables, REST responses and dropped files."""
