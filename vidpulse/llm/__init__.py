"""Operators for preparing language-model training text: cleaning, deduplication, mixing and encoding."""
