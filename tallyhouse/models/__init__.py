"""Clustering, nearest-neighbour, forecasting and prediction models trained on warehouse data."""
