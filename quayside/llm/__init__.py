"""Operators that prepare text corpora for language-model training.

Every module holds one operator on DataFrames and, at its end, functions of (spark, folder)
that apply it to the corpus tables of a folder (documents, embeddings, pages, labels).
"""
