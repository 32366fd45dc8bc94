"""Operators that turn a raw text corpus into training data. See README.md in this folder.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task so it need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
