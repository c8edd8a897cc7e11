"""Pipelines that update several catalog tables together: loads, merges and maintenance."""
