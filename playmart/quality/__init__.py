"""Constraint checks for the star schema and audits of the source event log."""
