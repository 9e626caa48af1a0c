"""Preparation of text corpora for training language models.

Each module holds one operator over a table of documents or pages.  ``queries``
runs them over a folder of ``<table>.parquet`` inputs with production settings."""

import sys

from pyspark import cloudpickle

# Tasks carry the functions they run, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
