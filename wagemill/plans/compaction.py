"""Compact the small files produced by streaming ingestion."""

from wagemill.errors import JobError
from wagemill.sources.files import count_rows_per_file
from wagemill.sources.tables import TableFiles

SMALL_FILE_ROWS = 100_000

# Target rows per compacted file, as a multiple of the small-file threshold. Files may reach twice that.
_MERGED_SIZE = 10


def compact_table(table: TableFiles, small_rows: int = SMALL_FILE_ROWS) -> None:
    """Compact files with fewer than ``small_rows`` rows, leaving at most one small file.

    Larger files are not rewritten, and concurrent loads are safe. The replaced files are no longer
    part of the table; ``table.replaced()`` lists them for deletion once all readers have finished.
    """
    if small_rows < 1:
        raise JobError("the size below which a file is small must be at least one row")
    row_counts = count_rows_per_file(table.spark, table.folder, table.live())
    small_files = [
        name for name, row_count in row_counts.items() if row_count < small_rows
    ]
    if len(small_files) > 1:
        total_rows = sum(row_counts[name] for name in small_files)
        compacted_df = table.read(small_files).repartition(
            max(1, total_rows // (small_rows * _MERGED_SIZE))
        )
        table.rewrite(small_files, compacted_df, total_rows, "merged")
