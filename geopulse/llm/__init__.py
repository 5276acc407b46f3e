"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own interface; ``jobs`` applies them
to whole landed tables. Code that runs inside tasks is imported by name, so
the executors need this package on their path (``--py-files`` or installed).
"""
