"""Operators for preparing language-model training data at scale.

Each module holds one operator as ``DataFrame -> DataFrame`` functions;
``queries`` applies them to whole tables.  Nothing else in the library imports
this subpackage.
"""

import sys

from pyspark import cloudpickle

# Functions of this subpackage travel to the Python workers by value, so that
# executors need no copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
