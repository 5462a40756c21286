"""Boosted trees, forests, principal components and self-training."""
