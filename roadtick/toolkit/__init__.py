"""Skew-resistant joins, rankings and window operations that distribute hot keys across tasks."""
