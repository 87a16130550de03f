"""Preparing text for language-model training: cleaning, deduplication, labelling and packing."""
