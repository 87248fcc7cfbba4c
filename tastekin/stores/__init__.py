"""Persisted tables and models that are updated incrementally as new data arrives."""
