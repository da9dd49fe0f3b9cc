"""DataFrame-to-DataFrame transformations.

Many take a `Register`: any mapping from table name to DataFrame, such as a plain dict or a
`Warehouse`.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

Register = Mapping[str, DataFrame]
