"""Reusable DataFrame transformations for catalog loads and reports."""
