"""Operators that prepare a text corpus for training language models.

Nothing outside this subpackage imports it, so it can be left out of an installation.
"""
