"""Analytical reports on song popularity, audience and listening activity."""
