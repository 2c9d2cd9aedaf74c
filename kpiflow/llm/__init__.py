"""Operators that turn raw text tables into training data for language models.

Each module holds one operator with a general interface; ``queries`` applies
them with production settings to whole tables.
"""
