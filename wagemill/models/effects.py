"""Regularised additive effects for high-cardinality labels, stored as a table.

Job titles are free text, so their cardinality grows with the data and the weights may not fit on a
single machine. Each row represents its labels as arrays of ``token`` strings, one array per label
group. Rows with the same tokens have the same effects, so tokens are processed once per distinct
``token_set``, and the rows themselves are only aggregated and joined on that key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, flatten, from_json, size, to_json

from wagemill.operators.lookup import Lookup
from wagemill.session import materialize

# Ridge penalty as a pseudo-count: each label gets this many extra rows with zero effect.
_PRIOR_JOBS = 3.0


def token_set(token_groups: Sequence[Column]) -> Column:
    """Serialize a row's token groups to a JSON string for use as a cheap grouping and join key."""
    return to_json(array(*token_groups))


def fit_effects(
    train_df: DataFrame, residual: Column, n_groups: int
) -> tuple[Lookup, Lookup]:
    """Fit and return lookups of ``effect`` by ``token`` and ``label_effect`` by ``token_set``.

    ``label_effect`` is the sum of a set's token effects. Each row of ``train_df`` has a
    ``token_set`` and is weighted by its ``jobs`` count. The input is scanned once. Each of the
    ``n_groups`` token groups is fitted to the part of ``residual`` unexplained by earlier groups.
    """
    totals = materialize(
        train_df.groupBy("token_set").agg(
            F.sum(col("jobs") * residual).alias("pull"), F.sum("jobs").alias("jobs")
        )
    )
    effects = Lookup.of(_compute_shrunk_means(totals, 0))
    effect_sums = _sum_effects_by_token_set(totals, effects)
    for group_index in range(1, n_groups):
        residuals_df = with_label_effect(totals, effect_sums).withColumn(
            "pull", col("pull") - col("jobs") * col("label_effect")
        )
        effects = Lookup.of(
            effects.table.union(_compute_shrunk_means(residuals_df, group_index))
        )
        effect_sums = _sum_effects_by_token_set(totals, effects)
    return effects, effect_sums


def with_label_effect(df: DataFrame, effect_sums: Lookup) -> DataFrame:
    """Add ``label_effect`` by joining on ``token_set``, defaulting to 0 for unmatched rows."""
    return effect_sums.attach_to(df, ["token_set"]).fillna(0.0, ["label_effect"])


def with_summed_effects(
    df: DataFrame, token_groups: Sequence[Column], effects: Lookup
) -> DataFrame:
    """Add ``label_effect``, the sum of each row's token effects. Unknown tokens contribute 0."""
    keyed_df = df.withColumn("token_set", token_set(token_groups))
    effect_sums = _sum_effects_by_token_set(
        keyed_df.select("token_set").distinct(), effects
    )
    return with_label_effect(keyed_df, effect_sums).drop("token_set")


def _compute_shrunk_means(totals: DataFrame, group_index: int) -> DataFrame:
    """Estimate each token's effect as its mean residual, shrunk towards zero.

    With one token per set this is the ridge solution. Multiple tokens split the residual equally,
    so labels that always co-occur do not double-count it.
    """
    exploded_df = totals.withColumn("tokens", _parse_token_set()[group_index]).select(
        explode("tokens").alias("token"),
        "pull",
        (col("jobs") * size("tokens")).alias("weight"),
    )
    effect = F.sum("pull") / (F.sum("weight") + _PRIOR_JOBS)
    return exploded_df.groupBy("token").agg(effect.alias("effect"))


def _sum_effects_by_token_set(token_sets: DataFrame, effects: Lookup) -> Lookup:
    exploded_df = token_sets.select(
        "token_set", explode(flatten(_parse_token_set())).alias("token")
    )
    matched_df = effects.attach_to(exploded_df, ["token"], "inner")
    return Lookup.of(
        matched_df.groupBy("token_set").agg(F.sum("effect").alias("label_effect"))
    )


def _parse_token_set() -> Column:
    return from_json("token_set", "array<array<string>>")
