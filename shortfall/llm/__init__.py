"""Preparing text for language-model training: cleaning, selection, tokens and packing."""
