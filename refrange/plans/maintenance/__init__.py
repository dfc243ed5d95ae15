"""Maintenance of the nights table: the scheduled run, and each of its steps as a standalone job."""
