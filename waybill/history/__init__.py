"""Batch jobs that apply changes to stored data or build point-in-time views of it."""
