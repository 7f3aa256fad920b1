"""Text preprocessing for language-model training: filtering, deduplication, tokenisation, scoring and packaging.

Operators take a DataFrame of documents with an integer `doc_id` and a `text` column. Unless documented otherwise:

- the output has one row per input row and all input columns; added columns overwrite those with the same name;
- null text is treated as empty, and text is processed in full regardless of length;
- duplicate rows get the same result, and a null `doc_id` sorts last wherever order matters;
- empty input produces an empty result with the usual schema.

Embedding operators take a DataFrame with an integer `vec_id` and an `embedding`, and each documents which rows it uses.
Task code is pickled by value, so this library does not need to be installed on executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
