"""Match and monitor a stream of free-form address requests against a prebuilt index."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count_if,
    expr,
    lit,
    pmod,
    timestamp_seconds,
    unix_seconds,
)

from adresar.search.counting import HitCounter
from adresar.search.index import AddressIndex
from adresar.search.matching import answers_table, match_requests, parse_requests
from adresar.sources.location import Location
from adresar.sources.table import BatchId, Table
from adresar.streaming.batches import MicroBatchJob

_HOURLY_COUNT_CONDITIONS = {
    "request_count": "true",
    "empty_count": "size(query) = 0",
    "miss_count": "size(query) > 0 AND hit_count = 0",
    "late_count": "received_at > requested_at + INTERVAL 1 HOUR",
}


class RequestMatcher(MicroBatchJob):
    """Appends the best match for each incoming request to `answers`."""

    def __init__(self, location: Location, index: AddressIndex):
        self.answers = answers_table(location)
        self._index = index

    def process(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        """Match a micro-batch of requests and append the results."""
        self.answers.append(match_requests(batch_df, self._index), batch_id)


class MissMonitor(MicroBatchJob):
    """Maintains total, empty, unmatched and late request counts per UTC hour in `hours`.

    No watermark is used because requests must be counted however late they arrive. Each
    micro-batch adds its counts to the stored totals, which have one row per hour.
    """

    def __init__(self, location: Location, index: AddressIndex):
        counts_ddl = ", ".join(f"{name} bigint" for name in _HOURLY_COUNT_CONDITIONS)
        self.hours = Table(location, f"hour_start timestamp, {counts_ddl}")
        self._index = index

    def process(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        """Add a micro-batch of requests to the hourly counts."""
        epoch_seconds = unix_seconds(coalesce("requested_at", "received_at"))
        hour_start = timestamp_seconds(
            epoch_seconds - pmod(epoch_seconds, lit(3600))
        ).alias("hour_start")
        counts_df = (
            HitCounter(parse_requests(batch_df, self._index.analyzer), self._index)
            .per_query()
            .groupBy(hour_start)
            .agg(
                *(
                    count_if(expr(condition)).alias(name)
                    for name, condition in _HOURLY_COUNT_CONDITIONS.items()
                )
            )
        )
        sum_exprs = (F.sum(name).alias(name) for name in _HOURLY_COUNT_CONDITIONS)
        self.hours.overwrite(
            counts_df.union(self.hours.read()).groupBy("hour_start").agg(*sum_exprs),
            batch_id,
        )
