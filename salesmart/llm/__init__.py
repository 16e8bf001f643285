"""Operators that clean, measure and encode text corpora for language-model training."""
