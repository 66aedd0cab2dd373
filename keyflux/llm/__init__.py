"""Preparing text for training language models: copies, near copies, repeated
passages, personal data, quality, mixing, search, sharding and tokens."""
