"""Prepare a text corpus for training language models: score, deduplicate, decontaminate and pack it.

Every operator takes a DataFrame ``docs`` with ``doc_id`` and ``text`` columns and processes the full text. Null text
is treated as empty, IDs may be null or duplicated, other columns may have any name, and empty input gives empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
