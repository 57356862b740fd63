"""Operators for preparing language-model training data.

Each module is one operator on a DataFrame of documents, pages or vectors, with
keyword parameters and defined results for nulls and empty input.  Functions
ending in ``_report`` apply an operator to the tables of a data folder.
"""

from rostra.shipping import ship_with_tasks

ship_with_tasks(__name__)
