"""Batch jobs: each reads raw inputs from a folder, writes its layers, and returns its result table."""
