"""Corrections for registrations that are incomplete, misspelled or not in the catalog."""
