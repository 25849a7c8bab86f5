"""Reusable DataFrame transformations for the jobs in ``cabrank.plans``."""
