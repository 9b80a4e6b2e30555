"""Operators that clean, deduplicate, label and mix text corpora for language-model training."""
