"""Loads, reports, audits and models, implemented as DataFrame transformations."""
