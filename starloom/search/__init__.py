"""Search, similarity and suggestions over a published catalog and its embeddings."""
