"""Graph analytics on artist and listener relationships."""
