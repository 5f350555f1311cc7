"""Geospatial analyses based on vehicle coordinates rather than the registered state, county or city."""
