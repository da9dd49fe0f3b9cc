"""A voting classifier stored as a table, so that its vocabulary can scale with the register."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    inline_outer,
    lit,
    mode,
    struct,
    transform,
    when,
)

from adresar.operators.joins import lookup
from adresar.sources.location import Location
from adresar.sources.scratch import materialize
from adresar.sources.table import Table

_MODEL_SCHEMA = "feature string, votes array<struct<label: string, weight: double>>"
_SMOOTHING = 0.5
_VOTE_EXPONENT = 3


class VotingModel:
    """Classifier in which each feature casts weighted votes for the labels it co-occurred with.

    The weight is the cube of the label's smoothed relative frequency for that feature, so a feature
    specific to one label outweighs features spread across all labels. Training is an aggregation
    and prediction is a single join.
    """

    def __init__(self, location: Location):
        self.table = Table(location, _MODEL_SCHEMA)

    @property
    def commonest_label(self) -> str | None:
        """The most frequent training label, used as a fallback; None if training data was empty."""
        return self.table.notes()["commonest_label"]

    def fit(self, examples: DataFrame) -> None:
        """Train on `features` (an array of distinct strings) and `label`, and save the model."""
        examples = materialize(examples.select("features", "label").dropna())
        most_frequent_label = examples.agg(mode("label", deterministic=True)).first()[0]
        feature_counts = (
            examples.select(explode("features").alias("feature"), "label")
            .groupBy("feature", "label")
            .agg(count("*").alias("times"))
            .groupBy("feature")
            .agg(
                collect_list(struct("label", "times")).alias("seen"),
                F.sum("times").alias("total"),
            )
        )
        votes = transform(
            "seen",
            lambda label_count: struct(
                label_count.label.alias("label"),
                (
                    (label_count.times / (col("total") + _SMOOTHING)) ** _VOTE_EXPONENT
                ).alias("weight"),
            ),
        )
        self.table.overwrite(
            feature_counts.withColumn("votes", votes),
            commonest_label=most_frequent_label,
        )

    def predict(self, examples: DataFrame) -> DataFrame:
        """Replace `features` with the `predicted` label and a `confidence` from 0 to 1.

        The other columns are used as the grouping key, so they must uniquely identify each row.
        """
        key_columns = [name for name in examples.columns if name != "features"]
        scored_df = (
            examples.select(*key_columns, explode_outer("features").alias("feature"))
            .transform(lookup, self.table.read(), "feature")
            .select(*key_columns, inline_outer("votes"))
            .groupBy(*key_columns, "label")
            # Decimal sums are order-independent, which keeps near ties deterministic.
            .agg(F.sum(col("weight").cast("decimal(8, 7)")).alias("score"))
            .groupBy(*key_columns)
            .agg(
                F.max(struct("score", "label")).alias("best"),
                F.sum("score").alias("total"),
            )
        )
        predicted = coalesce("best.label", lit(self.commonest_label))
        vote_share = col("best.score") / (col("total") + _SMOOTHING**_VOTE_EXPONENT)
        confidence = when(predicted.isNotNull(), coalesce(vote_share, lit(0.0)))
        return scored_df.select(
            *key_columns, predicted.alias("predicted"), confidence.alias("confidence")
        )
