"""Preparation of text corpora for training language models: language
identification, near-duplicate and repeated-passage removal, personal data,
toxicity, mixing, sharding, packing, and search over embeddings."""
