"""Operators that prepare text for language-model training.

Each module holds one operator with its general interface, and the job over
the ``documents`` (or ``embeddings``, ``labels``) table that applies it. No
other part of the library imports this subpackage.
"""
