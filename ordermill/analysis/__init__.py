"""Exact analyses beyond the dashboard: trends, assortment, shipping, baskets and teams."""
