"""Text preprocessing for language model training: filter, deduplicate, mix, encode, shard.

Also includes operators for clustering spelling variants and for embedding search and whitening.

Unless documented otherwise, operators read the ``doc_id`` and ``text`` columns, and:

* null text is treated as empty, and text is never truncated;
* null or duplicate ``doc_id`` values are allowed, and each input row produces one output row;
* filters deduplicate rows with the same id and text, keeping the row whose other columns sort
  first when serialized as JSON, regardless of input order;
* empty input produces an empty result with the usual schema;
* other columns are ignored regardless of name, or passed through unchanged by filters.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
