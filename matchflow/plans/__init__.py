"""Analytical plans over the flattened tables and the stored ball table."""
