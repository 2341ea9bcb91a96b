"""Operators that prepare text for training language models.

Each module holds one operator and its ready-made query over the standard tables
(``documents``, ``benchmark``, ``pages``, ``conversations``).
"""
