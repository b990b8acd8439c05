"""Operators that turn a raw text corpus into training data for language models.

A corpus is a DataFrame with an integer `doc_id` column and a `text` column. Null text is treated as empty. Other
columns may have any name: reports ignore them, and filters pass them through unchanged. Multi-pass operators checkpoint
their intermediate results under `spark.checkpoint.dir`, so they survive executor loss.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so executors need numpy, pyarrow and tokenizers but not this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
