"""Workflows with side effects. Jobs take their inputs and output directories as arguments."""
