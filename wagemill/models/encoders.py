"""Label encoders that map categorical features to numeric codes for the linear model."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from wagemill.functions.labels import map_label, normalize_labels
from wagemill.operators.columns import alias_columns
from wagemill.operators.lookup import Lookup
from wagemill.operators.ordering import with_running_total
from wagemill.schemas import ENCODED_FEATURES, INT, LABEL_ENCODER_SCHEMA
from wagemill.session import materialize

UNKNOWN_LABEL = -1

_MAX_INLINE_LABELS = 64


class LabelEncoders:
    """Applies a ``(feature, label_text, label_code)`` table to batch or streaming DataFrames.

    Small tables are inlined into the column expression. Fitted encoders contain every spelling
    seen in the data, so larger tables are joined instead.
    """

    def __init__(self, table: DataFrame) -> None:
        self.table = table.select(*LABEL_ENCODER_SCHEMA.names)
        self._entries = self.table.take(_MAX_INLINE_LABELS + 1)
        self._lookup = (
            Lookup.of(self.table) if len(self._entries) > _MAX_INLINE_LABELS else None
        )

    def encode(
        self, df: DataFrame, labels: Mapping[str, Column], prefix: str = ""
    ) -> DataFrame:
        """Encode each feature's label into the column ``prefix + feature``.

        Unknown and null labels are encoded as -1. Features not in ``labels`` are unchanged.
        """
        if self._lookup is None:
            return df.withColumns(
                {
                    prefix + name: self._inline_code(name, label)
                    for name, label in labels.items()
                }
            )
        for name, label in labels.items():
            df = self._join_code(df, name, label, prefix + name)
        return df

    def _inline_code(self, feature: str, label: Column) -> Column:
        codes = {
            row.label_text: row.label_code
            for row in self._entries
            if row.feature == feature
        }
        return coalesce(map_label(label, codes), lit(UNKNOWN_LABEL))

    def _join_code(
        self, df: DataFrame, feature: str, label: Column, output_col: str
    ) -> DataFrame:
        codes = self._lookup.narrowed(
            lambda table: table.filter(col("feature") == feature).select(
                col("label_text").alias("_label"), col("label_code").alias("_code")
            )
        )
        return (
            codes.attach_to(df.withColumn("_label", label), ["_label"])
            .withColumn(output_col, coalesce("_code", lit(UNKNOWN_LABEL)))
            .drop("_label", "_code")
        )


def fit_label_encoders(salaries: DataFrame) -> DataFrame:
    """Fit encoders by numbering each feature's distinct labels from 0 in code point order."""
    labels = materialize(
        salaries.select(*ENCODED_FEATURES)
        .distinct()
        .select(*alias_columns(normalize_labels()))
        .unpivot([], list(ENCODED_FEATURES), "feature", "label_text")
        .distinct()
        .withColumn("one", lit(1))
    )
    return with_running_total(labels, ["feature"], ["label_text"], "one").select(
        "feature",
        "label_text",
        (col("running_total") - 1).cast(INT).alias("label_code"),
    )
