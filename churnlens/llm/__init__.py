"""Operations for preparing text corpora for language-model training."""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with the job: executors need NumPy, Arrow
# and the tokenizer libraries, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
