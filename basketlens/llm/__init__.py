"""Preparation of language-model training data: cleaning, deduplication, mixing and encoding.

Nothing else in the library imports this subpackage.
"""

import sys

from pyspark import cloudpickle

# Tasks run these modules' functions: ship their code along, so executors need no copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
