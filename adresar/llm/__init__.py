"""Text corpus preprocessing for language model training.

The operators read documents from a DataFrame with an integer `doc_id` and a string `text`. Unless
documented otherwise, they handle edge cases as follows:

- Null text is treated as an empty string, and long texts are never truncated.
- A null `doc_id` is a valid id and sorts first.
- Rows with the same id and text are treated as one document and get the same result.
- Extra columns are passed through, unless an output column of the same name overwrites them.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
