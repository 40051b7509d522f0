"""Track model releases and which one is active for serving."""

from pyspark.sql import SparkSession

from wagemill.models.scoring import RequestScorer, load_scorer
from wagemill.schemas import TEXT, schema
from wagemill.session import create_small_dataframe, unique_name
from wagemill.sources.tables import KeyedTable

_RELEASE_SCHEMA = schema(model_name=TEXT)


class ServingFolder:
    """Versioned releases of either model type. The highest version is active.

    A release is an immutable copy of a model and its encoders. Its version is assigned only once
    the copy is complete, so readers never see a partial model. Assumes a single writer.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark, self._folder = spark, folder
        self._releases = KeyedTable(
            spark, f"{folder}/releases", _RELEASE_SCHEMA, key=[]
        )

    def put_in_use(self, model_folder: str) -> int:
        """Release a saved model and return its version. If it fails to load, nothing changes."""
        model_name = unique_name("model")
        load_scorer(self._spark, model_folder).save(f"{self._folder}/{model_name}")
        version = (self.current_release() or 0) + 1
        self._releases.replace(
            create_small_dataframe(self._spark, [(model_name,)], _RELEASE_SCHEMA),
            version,
        )
        return version

    def current_release(self) -> int | None:
        """Return the active release version, or None if there are no releases."""
        return self._releases.version()

    def scorer(self, version: int) -> RequestScorer:
        """Load the scorer for a release version."""
        model_name = self._releases.read(before=version + 1).first().model_name
        return load_scorer(self._spark, f"{self._folder}/{model_name}")
