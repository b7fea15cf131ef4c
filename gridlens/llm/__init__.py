"""Preparation of text corpora for language-model training: tokens, duplicates, personal data, archives, chat."""
