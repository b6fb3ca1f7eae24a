"""Preparation of text corpora for language-model training.

One module per operator, each a ``DataFrame -> DataFrame`` function over any
table with an id and a text column; ``queries`` runs them over the tables of a
data folder.
"""
