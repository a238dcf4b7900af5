"""Batch jobs with explicit inputs and output folders, suitable for running from a scheduler."""
