"""Preparing text corpora for training language models.

Filters, scans, scores and packs tables of documents: toxicity, language,
secrets, licence notices, near and partial duplicates, benchmark leaks,
fingerprints, language-model scores and packed token sequences. Every operator
takes a DataFrame with an id and a text column and works on whole texts.
"""
