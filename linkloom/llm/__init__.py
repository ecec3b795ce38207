"""Turn crawled text into training data: extract, filter, deduplicate, redact, tokenize and pack.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

from linkloom import errors

# Pickle these modules by value so executors only need the third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(errors)
