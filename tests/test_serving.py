"""Tests for deploying a model to a running prediction stream."""

import math
from dataclasses import replace

import pytest
from pyspark.errors import AnalysisException

from tests.support import table
from wagemill.models.queries import score_all_features
from wagemill.models.serving import ServingFolder
from wagemill.schemas import REQUEST_SCHEMA


def test_incomplete_model_is_not_deployed(spark, tiny_dir, tmp_path):
    encoders_df = spark.read.parquet(f"{tiny_dir}/label_encoders.parquet")
    encoders_df.write.parquet(f"{tmp_path}/half/label_encoders.parquet")
    release_store = ServingFolder(spark, f"{tmp_path}/serving")
    with pytest.raises(AnalysisException):
        release_store.put_in_use(f"{tmp_path}/half")
    assert release_store.current_release() is None
