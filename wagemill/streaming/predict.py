"""Streaming inference for prediction requests."""

from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wagemill.errors import JobError
from wagemill.models.scoring import RequestScorer
from wagemill.models.serving import ServingFolder
from wagemill.plans.predict import PredictionTables, score_and_log
from wagemill.schemas import LONG, schema
from wagemill.session import create_small_dataframe
from wagemill.sources.files import write_if_absent
from wagemill.streaming.runner import Batch, start_batches


def start_predictions(
    requests_df: DataFrame,
    scorer: RequestScorer,
    tables: PredictionTables,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Run the prediction job on each micro-batch with a fixed model."""
    tables.log.create_if_absent()

    def write_batch(batch: Batch) -> None:
        score_and_log(batch.rows, scorer, tables, batch.load_id)

    return start_batches(requests_df, write_batch, checkpoint, interval)


def start_serving(
    requests_df: DataFrame,
    release_store: ServingFolder,
    tables: PredictionTables,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Score each micro-batch with the current model, picking up new releases without a restart.

    Each batch pins its release before writing, so a retry after a newer release still produces
    replies consistent with the log rows from the first attempt.
    """
    if release_store.current_release() is None:
        raise JobError("no model has been put in use")
    tables.log.create_if_absent()
    get_scorer = lru_cache(maxsize=1)(release_store.scorer)

    def write_batch(batch: Batch) -> None:
        release_rows = [(release_store.current_release(),)]
        release_df = create_small_dataframe(
            requests_df.sparkSession, release_rows, schema(release=LONG)
        )
        release = (
            write_if_absent(release_df, f"{checkpoint}/releases/{batch.number}")
            .first()
            .release
        )
        score_and_log(batch.rows, get_scorer(release), tables, batch.load_id)

    return start_batches(requests_df, write_batch, checkpoint, interval)
