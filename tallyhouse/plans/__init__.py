"""Analyses, organized as one package per domain.

In each package, the topic modules contain DataFrame transformations, ``reports`` contains the end-to-end jobs,
``queries`` runs each analysis on a data directory, and ``sql`` contains the equivalent reference SQL.
"""
