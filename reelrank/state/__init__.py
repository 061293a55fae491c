"""Persisted service state: catalog, watch log, totals, recommendation lists and search index."""
