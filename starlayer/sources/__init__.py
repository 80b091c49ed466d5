"""Data sources and storage: extracts, CSV feeds, persisted tables and scratch space."""
