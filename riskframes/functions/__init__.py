"""Reusable column expressions, independent of any table schema."""
