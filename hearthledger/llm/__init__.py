"""Text corpus preprocessing for language model training.

Operators take a documents DataFrame with an integer `doc_id` that identifies each `text`. Unless
documented otherwise, null text is treated as empty, rows with a null `doc_id` are dropped because
results could not reference them, other columns are ignored regardless of name, and empty input
produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed. Spark still pickles
# the classes of broadcast values by reference, so those values are sent as plain tuples.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
