"""Text preprocessing operators for language model training. Nothing else in the library depends on them.

Documents are DataFrames with an integer `doc_id` column and a `text` column. Each operator reads only its documented
columns, so extra columns never affect it, regardless of their names. Null text is always treated as an empty string.
"""

import sys

from pyspark import cloudpickle

# Pickle the few executor-side functions by value so this package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
