"""Batch jobs that connect the operators to file inputs and outputs. All paths are passed as arguments."""
