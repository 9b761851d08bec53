"""Prepare language model training data from crawled pages and documents.

All operators take full, untruncated texts. Null text is treated as empty, duplicate rows get no
special handling, and empty input produces an empty result with the usual schema. Columns added by
an operator overwrite input columns of the same name; other columns are unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
