"""Corpus preparation for language-model training: scoring, filtering, de-duplication, redaction, tokens and packing."""
