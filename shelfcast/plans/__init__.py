"""Batch jobs that compose operators and publish their outputs atomically."""
