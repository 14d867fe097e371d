"""Preparing text corpora for training language models, as Spark jobs.

Each module holds one operator that takes a table of documents (or pages) and
returns a DataFrame; ``queries`` applies them to the tables of a folder.
"""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with their code, so executors need no copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
