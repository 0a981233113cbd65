"""Document generation, embeddings, vector search and question answering."""
