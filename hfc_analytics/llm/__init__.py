"""Prepare training data from a text corpus: scoring, filtering, deduplication, decontamination and packing.

Every operator takes a DataFrame with an integer ``doc_id`` and a ``text`` column. Unless documented otherwise:

- Null text is treated as empty, and empty input produces an empty result with the usual schema.
- Documents are processed whole. Task memory scales with the longest document, not with partition size.
- IDs may be null or duplicated. Each input row produces one output row, and identical rows get identical results.
- Other columns pass through unchanged, including nulls. An output column overwrites an input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
