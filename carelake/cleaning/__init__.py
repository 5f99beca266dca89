"""Cleaning transformations for raw visits, customers and app events."""
