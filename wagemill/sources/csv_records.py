"""Split CSV files of any size into records, allowing for line breaks in quoted fields.

Files are read as plain lines, in parallel across file splits. Only lines with a quote that opens
or closes a field can change whether a line break is inside a field. Only their line numbers are
sorted to find the record boundaries, and only the lines of multiline records are shuffled.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    isnull,
    lag,
    last,
    left,
    length,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    struct,
    when,
)

from wagemill.operators.lookup import Lookup
from wagemill.operators.ordering import with_running_total
from wagemill.session import materialize

_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
_LATER_FIELDS = rf'(?:,(?:"{_QUOTED_TEXT}"|[^",]*+(?!")))*+'
# Parsed as the start of a record, the line ends inside a quoted field.
_OPENS_QUOTE = rf'\A(?:(?:"{_QUOTED_TEXT}"|(?!"))[^,]*+,)*+"{_QUOTED_TEXT}\z'
# Parsed from inside a quoted field, the line stays in that field, ends the record, or ends inside
# another quoted field.
_INSIDE_QUOTE = rf"\A{_QUOTED_TEXT}\z"
_CLOSES_QUOTE = rf'\A{_QUOTED_TEXT}"{_LATER_FIELDS}\r?\z'
_REOPENS_QUOTE = rf'\A{_QUOTED_TEXT}"{_LATER_FIELDS},"{_QUOTED_TEXT}\z'


def read_csv_records(spark: SparkSession, path: str) -> DataFrame:
    """Read each CSV record as ``record_text``, preserving line breaks inside quotes.

    ``record_id`` is unique and increases within a file, and ``record_no`` is the line offset from
    the header of ``file_name``. A quote that is not properly closed ends with its line, so the
    records after it are read as usual.
    """
    lines_df = _read_numbered_lines(spark, path)
    tagged_df = Lookup.of(_find_multiline_records(lines_df)).attach_to(
        lines_df, ["line"]
    )
    is_single_line = isnull("record_id")
    sorted_lines = sort_array(collect_list(struct("line", "value"))).value
    multiline_df = (
        tagged_df.filter(~is_single_line)
        .groupBy("record_id", "file_name")
        .agg(
            F.min("record_no").alias("record_no"),
            array_join(sorted_lines, "\n").alias("value"),
        )
    )
    single_line_df = (
        tagged_df.filter(is_single_line)
        .withColumn("record_id", col("line"))
        .select(*multiline_df.columns)
    )
    value = col("value")
    text = when(value.endswith("\r"), left(value, length(value) - 1)).otherwise(value)
    return (
        single_line_df.unionByName(multiline_df)
        .withColumn("record_text", text)
        .drop("value")
    )


def _read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read all lines and number them consecutively across files.

    The lines are materialized because another scan might produce different splits.
    """
    lines_df = materialize(
        spark.read.text(path, lineSep="\n").select(
            col("_metadata.file_path").alias("file_name"),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("place"),
            "value",
        )
    )
    splits_df = lines_df.groupBy("file_name", "split").agg(
        count("*").alias("lines"),
        F.min("place").alias("first_place"),
        lit(0).alias("all"),
    )
    first_line = col("running_total") - col("lines")
    offsets_df = with_running_total(
        splits_df, ["all"], ["file_name", "split"], "lines"
    ).select(
        "file_name",
        "split",
        (first_line - col("first_place")).alias("shift"),
        F.min(first_line).over(Window.partitionBy("file_name")).alias("header_line"),
    )
    line_number = col("place") + col("shift")
    return (
        Lookup.of(offsets_df)
        .attach_to(lines_df, ["file_name", "split"])
        .withColumns(
            {"line": line_number, "record_no": line_number - col("header_line")}
        )
        .select("file_name", "line", "record_no", "value")
    )


def _find_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Map each ``line`` of a multiline record to ``record_id``, the record's first line number."""
    value = col("value")
    quote_flags_df = lines_df.filter(
        value.contains('"') & ~value.rlike(_INSIDE_QUOTE)
    ).select(
        "file_name",
        "line",
        value.rlike(_OPENS_QUOTE).alias("opens"),
        value.rlike(_CLOSES_QUOTE).alias("closes"),
        value.rlike(_REOPENS_QUOTE).alias("reopens"),
    )
    # A line that cannot continue a quoted field starts a new record, regardless of earlier lines.
    resets_state = ~col("closes") & ~col("reopens")
    quote_flags_df = materialize(
        quote_flags_df.withColumn("afresh", resets_state.cast("int"))
    )
    segments_df = with_running_total(quote_flags_df, ["file_name"], ["line"], "afresh")
    window = Window.partitionBy("file_name", "running_total").orderBy("line")

    # Any other line either forces the quote state (inside or outside), keeps it, or toggles it.
    toggle_count = count_if(col("opens") & col("closes")).over(window)
    forces_state = resets_state | (col("opens") == col("reopens"))
    base_state = last(when(forces_state, col("opens").cast("int") + col("swaps")), True)
    ends_inside = (coalesce(base_state.over(window), lit(0)) + col("swaps")) % 2 == 1
    record_id = last(when(~col("starts_inside"), col("line")), True).over(window)
    return (
        segments_df.withColumn("swaps", toggle_count)
        .withColumn("ends_inside", ends_inside)
        .withColumn("starts_inside", lag("ends_inside", default=False).over(window))
        .withColumn("record_id", record_id)
        .filter(col("starts_inside") & col("closes"))
        .select("record_id", explode(sequence("record_id", "line")).alias("line"))
    )
