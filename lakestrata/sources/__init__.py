"""Readers and writers: CSV text sources, catalog tables and the layer databases."""
