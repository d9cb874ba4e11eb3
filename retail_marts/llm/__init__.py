"""Preparing text for language-model training: personal data, licences, page
text, source mixing, tokens, duplicates, quality and toxicity, all as Spark jobs
over a table of documents."""

import sys

from pyspark import cloudpickle

# Functions of this package travel with the tasks, so executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
