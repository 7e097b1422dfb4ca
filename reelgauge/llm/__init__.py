"""Prepare text corpora for training language models: archive, extract, filter, dedupe, tokenize."""
