"""Jaccard similarity self-join on word n-grams.

``shingles`` converts texts to shingle sets and MinHash signatures, ``chosen_path`` generates candidates,
``verification`` checks them with exact Jaccard similarity, and ``join`` runs the full pipeline.
"""
