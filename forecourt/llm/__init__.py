"""Jobs that prepare text for training language models: filter, deduplicate, mix, format, pack.

Nothing else in the library depends on this package. Each module implements one DataFrame operator,
``common`` contains shared helpers, and ``queries`` runs the operators on a directory of tables.
"""

from pyspark import cloudpickle

import forecourt

# Pickle task code by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(forecourt)
