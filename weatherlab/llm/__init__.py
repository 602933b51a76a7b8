"""Operators on text corpora: search, scoring, scans, deduplication, tokens and URL verdicts.

Each module holds one operator, ``queries`` applies them to whole tables, and
nothing else in the library depends on this package.
"""
