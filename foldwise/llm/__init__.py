"""Operators that turn a raw corpus into training data for language models.

Nothing else in foldwise imports this package. In addition to the core dependencies, it requires ``regex``,
``tokenizers`` and ``xxhash``. Run its jobs with ``python -m foldwise.llm``.
"""
