"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own interface; ``queries`` applies
them to whole landed tables. Tasks run these functions on executors, so the
package must be importable there (``--py-files`` or an installed wheel).
"""
