"""Operators that turn a raw text corpus into training data: score, filter, deduplicate, mix, pack.

See `README.md` in this directory. The rest of the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
