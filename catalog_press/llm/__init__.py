"""Filter, deduplicate and pack a text corpus for language model training.

Documents are rows with an integer ``doc_id`` and a string ``text``. Operators that return documents pass through
all other columns regardless of name, except that an output column replaces an input column with the same name.
"""
