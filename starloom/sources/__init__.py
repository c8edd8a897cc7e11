"""Readers for CSV exports and for the Parquet tables of a data folder."""
