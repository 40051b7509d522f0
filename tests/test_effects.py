"""Check fitted label effects against a per-cell reference implementation."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from wagemill.models.effects import (
    fit_effects,
    token_set,
    with_label_effect,
    with_summed_effects,
)

CELL_SCHEMA = (
    "cell long, words array<string>, labels array<string>, residual double, jobs long"
)
WORDS = ["data", "lead", 'a "quote"', "line\nbreak", "], [", "é"]
PRIOR_JOBS = 3


def generate_cells(count):
    rng = random.Random(0)
    return [
        (
            cell_id,
            rng.sample(WORDS, rng.randrange(4)) if cell_id % 3 else ["data"],
            [f"title={rng.randrange(5)}"][: cell_id % 7],
            rng.gauss(0, 1),
            rng.randint(1, 9),
        )
        for cell_id in range(count)
    ]


def fit_reference_effects(cells):
    effects = Counter()
    for group in range(2):
        weighted_residuals, weights = Counter(), Counter()
        for _, words, labels, residual, n_jobs in cells:
            remaining_residual = residual - sum(
                effects[token] for token in words + labels
            )
            for token in (tokens := (words, labels)[group]):
                weighted_residuals[token] += n_jobs * remaining_residual
                weights[token] += n_jobs * len(tokens)
        effects.update(
            {
                token: weighted_residuals[token] / (weights[token] + PRIOR_JOBS)
                for token in weighted_residuals
            }
        )
    return effects


def test_fitting_by_token_set_equals_fitting_by_cell(spark, as_if_large):
    cells = generate_cells(300)
    expected_effects = fit_reference_effects(cells)
    token_groups = [col("words"), col("labels")]
    cells_df = spark.createDataFrame(cells, CELL_SCHEMA).withColumn(
        "token_set", token_set(token_groups)
    )
    effects, effect_sums = fit_effects(cells_df, col("residual"), len(token_groups))
    assert dict(effects.table.collect()) == pytest.approx(dict(expected_effects))

    def assert_effect_sums_match(rows, actual_df):
        expected_sums = {
            row[0]: sum(expected_effects[token] for token in row[1] + row[2])
            for row in rows
        }
        assert dict(
            actual_df.select("cell", "label_effect").collect()
        ) == pytest.approx(expected_sums)

    assert_effect_sums_match(cells, with_label_effect(cells_df, effect_sums))
    unseen_cells = [
        (0, ["new", "data"], ["title=1"], 0.0, 1),
        (1, [], ["title=new"], 0.0, 1),
    ]
    unseen_df = spark.createDataFrame(unseen_cells, CELL_SCHEMA)
    assert_effect_sums_match(
        unseen_cells, with_summed_effects(unseen_df, token_groups, effects)
    )
