"""Predict a request's region from its text, so that a search can try that region first."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, lit

from adresar.functions.terms import Analyzer
from adresar.learning.evaluation import report_accuracy, split_by_time
from adresar.learning.votes import VotingModel
from adresar.operators.joins import lookup
from adresar.operators.placements import get_latest_placements
from adresar.sources.location import Location
from adresar.sources.scratch import materialize


def _extract_features() -> Column:
    """Extract the distinct stems with at least four characters and no digits from a request.

    Numbers and abbreviations are excluded because they occur in every region.
    """
    stems = Analyzer(all_tokens=True).terms("request_text")
    informative_stems = F.filter(stems, lambda stem: stem.rlike("^[^0-9]{4,}$"))
    return array_distinct(informative_stems).alias("features")


def train_and_predict_regions(
    requests: DataFrame, hierarchy: DataFrame, cutoff: datetime, location: Location
) -> DataFrame:
    """Train on requests before `cutoff`, save the model, and predict regions for the rest.

    The `true_region` label is the current region of the object that the caller chose.
    """
    regions = get_latest_placements(hierarchy).selectExpr(
        "objectid AS chosen_objectid", "regioncode AS true_region"
    )
    labeled_df = materialize(lookup(requests, regions, "chosen_objectid"))
    train_df, test_df = split_by_time(labeled_df, cutoff)

    model = VotingModel(location)
    model.fit(train_df.select(_extract_features(), col("true_region").alias("label")))
    predictions = model.predict(
        test_df.select("request_id", "true_region", _extract_features())
    )
    predictions = materialize(
        predictions.withColumnRenamed("predicted", "predicted_region")
    )
    baseline = lit(model.commonest_label)
    report_accuracy(predictions, "true_region", "predicted_region", baseline, location)
    return predictions
