"""Operations that prepare a text corpus for training a language model.

Each module holds one operator over DataFrames; `queries` applies them to the
`documents`, `embeddings` and `benchmark` tables of a folder.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers travel with their code, so executors
# need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
