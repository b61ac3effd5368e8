"""Operators that turn raw text, web pages and chat logs into training data for language models.

All operators follow these conventions:

- Unused columns pass through, unless the operator documents its own output schema. An input column
  with the same name as an output column is overwritten.
- Texts are never truncated. Empty input produces empty output.
- Results are deterministic regardless of row order, partitioning or task retries.
"""

from pyspark import cloudpickle

import filmstrata

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(filmstrata)
