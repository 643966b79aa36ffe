"""Operators for preparing the text corpora that language models are trained on."""
