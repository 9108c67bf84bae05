"""Training-data operators over documents and embeddings: cleaning, deduplication, search, tokens, mixing."""
