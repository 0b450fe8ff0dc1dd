"""Structured Streaming jobs: landed file drops and the customer change feed."""
