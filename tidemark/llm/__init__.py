"""Preparation of language-model training text: tokens, packing, licences, duplicates, language, quality, scoring."""
