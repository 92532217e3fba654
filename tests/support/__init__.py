"""Synthetic tables and a pure-Python reference model of the shop for validating the jobs."""
