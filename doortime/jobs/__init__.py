"""Batch jobs: read a layer, transform it, validate the result and write the next layer."""
