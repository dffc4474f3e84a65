"""Reusable DataFrame transformations used to build the reports, models and jobs."""
