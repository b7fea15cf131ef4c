"""Latest record per key.

Query history is exported more than once per query: an in-flight record, the
final record and exact re-exports.  The current state of a key is the record
with the greatest export time.

The plan is one hash exchange on the key followed by a per-partition sort.
Spark 4 plans ``row_number() ... = 1`` as a window group limit, which also
runs a partial limit before the exchange, so exact re-exports collapse before
they are shuffled.  Columns a caller does not select are pruned through the
window down to the Parquet scan.  A key holds only the few records of one
query, so no key can be hot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, key: Sequence[str], order_by: str, tie_breakers: Sequence[str] = ()
) -> DataFrame:
    """Keep, per ``key``, the row with the greatest ``order_by`` value.

    Rows equal in key and ``order_by`` must be copies of one another, unless
    ``tie_breakers`` name further columns (descending) that decide between them.
    """
    order = [F.col(order_by).desc_nulls_last()] + [F.col(c).desc_nulls_last() for c in tie_breakers]
    w = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn("_latest_rank", F.row_number().over(w)).where("_latest_rank = 1").drop(
        "_latest_rank"
    )
