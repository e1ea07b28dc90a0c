"""Preparation of training text: filtering, deduplication, search, sharding and packing."""
