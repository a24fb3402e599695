"""Operators that prepare a text corpus for training a language model.

The input is *documents*: any DataFrame with an integer ``doc_id`` and a ``text`` column. Unless noted otherwise,

- null text is treated as an empty string, and long texts are never truncated;
- a null ``doc_id`` is treated as a regular id;
- duplicate rows (same id and text) each get the same result;
- empty input produces an empty result with the usual schema;
- other columns are never read, whatever their names. Functions that return the documents pass them through.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors need numpy and pyarrow but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
