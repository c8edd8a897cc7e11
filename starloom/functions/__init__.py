"""Column expressions for text, delimited lists, storage types and vectors."""
