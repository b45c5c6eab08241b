"""Boosted-tree models of reach: features, training and what-if scoring."""
