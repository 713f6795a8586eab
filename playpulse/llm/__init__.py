"""Preparing text for training language models: filtering, de-duplication, mixing, packing and search.

Each module holds one operator with its own general interface; `queries` applies them to the
tables of a folder. Nothing outside this subpackage imports it.
"""
