"""Text preprocessing for language model training: filtering, deduplication, redaction, formatting and packing.

Nothing else in the library depends on this subpackage. Its task functions are pickled by value, so executors need
numpy, pyarrow, xxhash and the tokenizer libraries installed, but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
