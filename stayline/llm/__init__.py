"""Text corpus preprocessing for language model training.

A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``. Each operator has its own
module, whose docstring explains the algorithm; ``queries`` applies them to a directory of tables.
Nothing else in the library depends on this package.
"""
