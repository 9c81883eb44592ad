"""Preparation of training text for language models.

Scoring, cleaning, deduplicating, mixing and formatting of web documents,
pages and conversations.  Each module is one operator over DataFrames;
``jobs`` applies them to the tables of a data folder.
"""
