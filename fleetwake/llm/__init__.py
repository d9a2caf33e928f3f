"""Text corpus preprocessing for language model training.

The operators take documents with an integer id column and a text column, both with configurable names. In all of them:

* Null text is treated as an empty string, and text is never truncated.
* Ids may be null or duplicated. Each operator documents how it handles such rows.
* Empty input produces an empty result.
* Other columns are ignored, or passed through unchanged by operators that return documents. Their names
  never collide with an operator's internal columns.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
