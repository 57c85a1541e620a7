"""Text corpus preprocessing for language model training.

A *documents* DataFrame has an integer ``doc_id`` and a ``text`` column. Throughout this package:

* Every row is a document, even if its id is null or duplicated. Repeated rows are exact duplicates.
* Null text is treated as an empty string. Texts are always read in full, regardless of length.
* Invalid UTF-8 bytes are decoded as U+FFFD. Text that is passed through unchanged preserves them.
* Other columns are never read, regardless of name; filters pass them through unchanged.
* Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
