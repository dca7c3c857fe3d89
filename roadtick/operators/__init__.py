"""Batch DataFrame transformations for traffic data."""
