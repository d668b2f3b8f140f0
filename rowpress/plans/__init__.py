"""Lazy export definitions: field lists, datasets, documents and saved profiles."""
