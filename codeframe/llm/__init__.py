"""Operators that prepare text corpora for language-model training: quality rules, near-duplicate
detection, personal data, secrets, mixing, sharding, packing and web archives."""
