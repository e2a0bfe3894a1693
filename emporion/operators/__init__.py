"""Reusable row operators: current rows, deduplication, numbering and checks."""
