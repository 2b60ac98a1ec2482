"""Preparing text for language-model training: cleaning, deduplication, scoring and tokenizing.

Each module holds one operator that works on any DataFrame with an id and a
text (or vector) column; :mod:`rivulet.llm.queries` applies them to the tables
of a folder.
"""
