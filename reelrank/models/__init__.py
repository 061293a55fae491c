"""Models trained on the catalog, watch log or click data, and user-supplied models."""
