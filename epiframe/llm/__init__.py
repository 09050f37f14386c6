"""Operators that prepare training text for language models, over tables of documents."""
