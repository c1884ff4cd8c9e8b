"""Preparation of text corpora for language-model training.

Each module holds one operator over a table of documents (``doc_id``, ``text``):
counting tokens, scoring and filtering, finding duplicates, removing benchmark
passages, and writing or packing token ids.  All of them run as Spark jobs whose
state is spread over the executors.

The Python code of tasks travels with the tasks, so executors need numpy, pyarrow
and tokenizers but no installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
