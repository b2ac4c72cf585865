"""Inputs of the loader: the landing folder listing, downloaded archives, index pages and stored tables."""
