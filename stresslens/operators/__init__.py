"""Reusable DataFrame operators: latest-row dedup and skew-safe sequence windows."""
