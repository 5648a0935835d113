"""Operators that prepare text corpora for language-model training: sharding,
near-duplicate search, line and benchmark cleaning, chat formatting, source
mixing, language identification, scoring, vector search and URL filters."""
