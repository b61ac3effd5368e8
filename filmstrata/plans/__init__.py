"""Batch jobs that compose operators for titles and ratings and handle their inputs and outputs."""
