"""Preparation of text corpora for training language models: language, quality and toxicity
scores, exact, near and substring de-duplication, source mixing, tokenization and scoring."""
