"""Operators that prepare training text for language models.

Everything here works on DataFrames of documents, web pages or token files.
The rest of the library never imports this package.
"""
