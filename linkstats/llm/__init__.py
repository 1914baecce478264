"""Preparing text corpora for language-model training on Spark.

Each module holds one operator: mixing sources (``mixing``), scoring text with
a masked model (``scoring``), finding benchmark passages (``phrases``), near
duplicates of vectors (``vectors``) and of texts (``near_duplicates``), quality
(``quality``), token files (``token_files``), resharding (``resharding``),
languages (``languages``), licences (``licenses``), exact copies
(``exact_duplicates``), compressed vectors (``vector_codes``) and texts with a
gap to fill (``infilling``).  ``jobs`` applies them to the tables of a folder.
"""

import sys

from pyspark import cloudpickle

# Tasks carry this package's functions with them, so executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
