"""Whole jobs assembled from the operators; each takes (spark, root folder)."""
