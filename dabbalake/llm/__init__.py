"""Preparation of language-model training data from the lake's free-text tables."""
