"""Operators that prepare text for language-model training: quality, language,
duplicates, licences, toxicity, tokens, packing and embeddings."""
