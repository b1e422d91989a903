"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library depends on this subpackage. Its code is pickled by value, so executors
need its third-party dependencies, but not the package itself.

All operators follow these conventions:

* Documents have the columns ``doc_id`` and ``text``. Null text is treated as an empty string.
* Texts are processed in full, regardless of length.
* Columns added by an operator overwrite input columns of the same name.
* Text offsets are zero-based and measured in code points. End offsets are exclusive.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
