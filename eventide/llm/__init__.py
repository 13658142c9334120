"""Operators that prepare text corpora for training language models:
near and exact deduplication, quality rules, licence and URL filters, text
extraction from web pages, chat formatting, mixing and packing.

Every operator takes and returns DataFrames.  ``eventide.llm.queries`` applies
each to the corpus tables of a folder.
"""
