"""Operators for preparing language-model training text: extraction, deduplication, filtering, scoring, mixing and encoding."""
