"""Preparing documents for language-model training: cleaning, de-duplication, mixing, tokens."""
