"""Preparing text corpora for language-model training, at corpus scale."""
