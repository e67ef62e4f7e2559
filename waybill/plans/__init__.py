"""Batch jobs that load the sources, publish the processed shipments and build the models."""
