"""Text-corpus preparation for language-model training, as Spark jobs.

Each module holds one operator with its general interface; ``queries`` applies
the operators to the ``documents``, ``benchmark``, ``labels`` and ``pages``
tables of a data folder.
"""
