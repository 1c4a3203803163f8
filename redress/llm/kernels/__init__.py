"""Compute kernels that run within a task on a single Arrow batch, tile or text."""
