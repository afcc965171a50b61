"""Operators that turn a raw text corpus into training data for language models.

Operators take a documents DataFrame with at least ``doc_id`` and ``text``, and never truncate the input text. Extra
columns never affect an operator, regardless of their names. Nothing else in the library imports this package.
"""

from tallyhouse.session import register_for_pickling

register_for_pickling(__name__)
