"""Prepare text corpora for language-model training: filter, deduplicate, mix and tokenise.

Each operator has its own module, and `queries` applies them to a directory of tables. Nothing
else in the library depends on this package.
"""
