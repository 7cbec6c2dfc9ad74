"""Corpus preparation for language models: tokenization, scoring, cleaning,
deduplication, mixing and search over tables of documents, pages and vectors.

Functions that run in tasks travel to the executors with their module's code,
so executors need numpy, pyarrow and the tokenizer libraries, not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
