"""Text preprocessing for LLM training: filtering, deduplication, formatting and tokenization.

Document operators read the `doc_id` and `text` columns and return every input row with result
columns added. They share these conventions:

- Null text is treated as empty. Each text is processed in full, so task memory scales with the
  longest single text, never with group size.
- Other columns pass through regardless of name, unless a result column of the same name overwrites them.
- Empty input produces an empty DataFrame with the usual output schema.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so the library doesn't have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
