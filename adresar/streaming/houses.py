"""Streaming upserts of current houses, handling late, duplicate and retracted versions."""

from pyspark.sql import DataFrame

from adresar import schema
from adresar.operators.joins import KeySet, union_by_name
from adresar.operators.versions import is_current, get_latest_records
from adresar.schema import HOUSE
from adresar.sources.location import Location
from adresar.sources.scratch import materialize
from adresar.sources.table import BatchId, Table
from adresar.streaming.batches import MicroBatchJob


class CurrentHouseUpserter(MicroBatchJob):
    """Maintains the `current` table, one row per house, from a stream of house versions.

    Retracting a version can make an older one current again, so all versions must be retained. The
    latest record of each is stored in the `versions` table rather than in streaming state. Each
    micro-batch looks up and writes only the versions and houses that it affects.
    """

    def __init__(self, location: Location):
        self.versions = Table(location / "versions", schema.ddl(HOUSE.table), key="id_")
        self.current = Table(
            location / "current", schema.ddl(HOUSE.table), key="objectid"
        )

    def process(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        """Insert, update or delete the houses affected by a micro-batch of versions."""
        stored_df = self.versions.read()
        version_keys = KeySet(batch_df.select("id_"))
        matched_df = materialize(version_keys.among(stored_df))
        latest_df = materialize(
            get_latest_records(union_by_name([matched_df, batch_df]), "id_").drop(
                "row_count"
            )
        )
        # An updated version may reference a different house than the record it replaces.
        house_keys = KeySet(union_by_name([matched_df, latest_df]).select("objectid"))
        other_versions_df = house_keys.among(stored_df).join(
            version_keys.rows, "id_", "left_anti"
        )
        current_df = get_latest_records(
            union_by_name([other_versions_df, latest_df]).filter(is_current()),
            "objectid",
        )
        self.current.replace_keys(house_keys.rows, current_df, batch_id)
        # Write versions last so that a retried batch still sees the records it replaces.
        self.versions.replace_keys(version_keys.rows, latest_df, batch_id)
