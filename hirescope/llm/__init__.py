"""Preparing text for language-model training: filtering, deduplication,
decontamination, mixing and sharding of document tables.

Each module holds one operator with a general interface (DataFrame in,
DataFrame out); ``queries`` applies them to whole tables.
"""
