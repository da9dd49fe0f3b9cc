"""Tag each token of a free-form address with its role: region, town, street, house and so on."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat_ws,
    get,
    inline,
    least,
    length,
    lit,
    map_filter,
    map_from_arrays,
    map_keys,
    regexp_replace,
    right,
    size,
    struct,
    transform,
    when,
)

from adresar.functions.tokens import tokenize
from adresar.functions.values import let
from adresar.learning.evaluation import report_accuracy, split_by_time
from adresar.learning.votes import VotingModel
from adresar.operators import Register
from adresar.operators.joins import lookup
from adresar.operators.placements import ADDRESS_LEVELS, build_address_levels
from adresar.sources.location import Location
from adresar.sources.scratch import materialize

NO_ROLE = "other"


def _describe_token(token: Column) -> Column:
    """Build a (token, shape, cue) struct for feature extraction.

    `shape` is the word shape, e.g. 9я for 17б. `cue` is the shape if the token contains a digit,
    otherwise its last four characters.
    """
    shape = regexp_replace(regexp_replace(token, "[0-9]+", "9"), "[a-z]+", "a")
    shape = regexp_replace(shape, r"[\p{L}&&[^a]]+", "я")
    cue = when(token.rlike("[0-9]"), shape).otherwise(right(token, lit(4)))
    return struct(token.alias("token"), shape.alias("shape"), cue.alias("cue"))


def _extract_features(token_info: Column, index: Column) -> Column:
    """Build features from a token's text, its form and its neighboring tokens."""
    second_prev_info, prev_info, next_info = (
        get("looks", index + offset) for offset in (-2, -1, 1)
    )
    capped_length = least(length(token_info.token), lit(6))
    feature_parts = {
        "token": [token_info.token],
        "form": [token_info.shape, right(token_info.token, lit(3)), capped_length],
        "follows": [token_info.shape, prev_info.cue],
        "precedes": [token_info.shape, next_info.cue],
        "among": [
            second_prev_info.shape,
            prev_info.shape,
            lit(">"),
            token_info.shape,
            next_info.shape,
        ],
    }
    return array(
        *(concat_ws(" ", lit(name), *values) for name, values in feature_parts.items())
    )


def _derive_true_role(token: Column) -> Column:
    """Return the level of the chosen address that contains the token.

    The result is `NO_ROLE` if no level contains it, and null if several do.
    """

    def resolve_role(roles: Column) -> Column:
        return when(size(roles) == 0, NO_ROLE).when(size(roles) == 1, roles[0])

    matching_levels = map_filter(
        "level_tokens", lambda _, tokens: array_contains(tokens, token)
    )
    return let(map_keys(matching_levels), resolve_role)


def _build_token_examples(requests: DataFrame, register: Register) -> DataFrame:
    chosen_ids = requests.select(col("chosen_objectid").alias("objectid"))
    level_tokens = transform(array(*ADDRESS_LEVELS), lambda name: tokenize(name))
    addresses = build_address_levels(register, only=chosen_ids).select(
        col("objectid").alias("chosen_objectid"),
        map_from_arrays(lit(ADDRESS_LEVELS), level_tokens).alias("level_tokens"),
    )
    examples = transform(
        "looks",
        lambda token_info, index: struct(
            (index + 1).alias("token_no"),
            token_info.token.alias("token"),
            _derive_true_role(token_info.token).alias("true_role"),
            _extract_features(token_info, index).alias("features"),
        ),
    )
    return (
        lookup(requests, addresses, "chosen_objectid")
        .withColumn("looks", transform(tokenize("request_text"), _describe_token))
        .select("request_id", "received_at", inline(examples))
    )


def train_and_predict_roles(
    requests: DataFrame, register: Register, cutoff: datetime, location: Location
) -> DataFrame:
    """Train on requests before `cutoff`, save the model, and predict token roles for the rest."""
    train_df, test_df = split_by_time(
        materialize(_build_token_examples(requests, register)), cutoff
    )

    model = VotingModel(location)
    model.fit(train_df.withColumnRenamed("true_role", "label"))
    predictions = materialize(
        model.predict(test_df.drop("received_at"))
        .withColumn("predicted_role", coalesce("predicted", lit(NO_ROLE)))
        .drop("predicted", "confidence")
    )
    baseline = lit(model.commonest_label)
    report_accuracy(predictions, "true_role", "predicted_role", baseline, location)
    return predictions
