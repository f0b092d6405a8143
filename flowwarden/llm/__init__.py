"""Prepare text for language model training: filtering, deduplication, mixing, formatting and sharding.

This package uses the library's shared helpers, and nothing else in the library depends on it.
"""
