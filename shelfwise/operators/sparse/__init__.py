"""Sparse vectors with positive weights: TF-IDF and exact cosine search."""
