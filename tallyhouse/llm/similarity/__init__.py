"""Similarity joins, near-duplicate clustering and nearest-neighbour search."""
