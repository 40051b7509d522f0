"""Quality rules built on how often a line recurs across the documents of its host.

Menus, footers and licence notices show up in many documents of one site. Such lines are removed,
and a document that has little left without them is rejected. Only built-in functions are used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_distinct,
    count_if,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from wagemill.llm.documents import (
    WORD_PATTERN,
    join_document_results,
    document_key,
    sanitize_text,
    with_struct_fields,
    extract_words,
)
from wagemill.llm.storage import Workspace, store
from wagemill.operators.columns import unique_column_name
from wagemill.operators.lookup import Lookup

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_REPEAT_WINDOW = 3


@dataclass(frozen=True)
class QualityRules:
    """The limits for lines and for documents.

    A line is boilerplate if more than ``max_line_documents`` documents of its host have it, and
    they are more than ``max_line_percent`` of the host's documents with words. A document needs
    ``min_words`` words both before and after the removal, and may lose ``max_removed_percent`` of
    its words to it. At most ``max_repeat_percent`` of its words may lie in repeated phrases.

    A notice, such as a licence, is boilerplate however large the host is. That is a line of at
    least ``min_notice_words`` words, of whose documents more than ``max_line_documents`` and more
    than half are independent: the frequent lines above aside, they have at most
    ``max_shared_percent`` of their words in recurring lines, which near copies exceed. A document
    keeps its notices if they come to ``min_words`` words and most of its words recur, since it is
    then the original that the others quote.
    """

    max_line_documents: int = 4
    max_line_percent: float = 1
    min_words: int = 50
    max_removed_percent: float = 50
    max_repeat_percent: float = 50
    min_notice_words: int = 3
    max_shared_percent: float = 25


def apply_quality_rules(
    docs: DataFrame, host: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Remove boilerplate lines from ``text`` and judge each document. No row is dropped.

    Adds the measures of ``with_text_measures``, taken before the removal, and:

    - ``removed_lines``, the numbers of the removed lines from 0, and their ``n_removed_words``;
    - ``base_failed``, if the text was too short or too repetitive to begin with;
    - ``kept``, if it is neither that nor depleted by the removal.

    Lines are compared without regard to case, white space and the value of numbers, and lines
    without a word always stay. Rows with a null host form one host. Rows with equal texts count as
    one document, since otherwise the copies of a text would condemn its original too. A value
    exactly at a limit passes. A text that loses nothing, even a null one, stays as it is.
    Repeated rows get equal verdicts, no rows give none, and columns named like an added one are
    replaced.
    """
    key = document_key(col(host))
    marked = join_document_results(
        with_text_metrics(docs), _find_boilerplate_lines(docs, host, key, rules), key
    )

    n_words = col("n_words")
    lost = coalesce("n_removed_words", lit(0))
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    is_depleted = (n_words - lost < rules.min_words) | (
        100 * lost > rules.max_removed_percent * n_words
    )
    return marked.withColumns(
        {
            "text": _remove_lines(col("text"), col("removed_lines")),
            "removed_lines": coalesce("removed_lines", array()),
            "n_removed_words": lost,
            "base_failed": base_failed,
            "kept": ~base_failed & ~is_depleted,
        }
    )


def with_text_metrics(docs: DataFrame) -> DataFrame:
    """Add five longs that describe ``text``, all 0 if it is null.

    ``n_words`` and ``word_chars`` count the words and their code points, ``n_symbols`` the
    characters ``#*$%&|<>``, ``n_dup_lines`` the lines with a word that equal an earlier line, and
    ``n_repeat_words`` the words in three-word phrases that the text has more than once.
    """
    text = sanitize_text()
    words, lines, phrases = (
        unique_column_name(docs, name) for name in ("words", "lines", "phrases")
    )
    worded_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    split = with_struct_fields(docs, {words: extract_words(text), lines: worded_lines})
    ordered = with_struct_fields(split, {phrases: _build_sorted_trigrams(col(words))})
    measures = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_words_in_repeated_trigrams(col(phrases)),
    }
    longs = {name: value.cast("long") for name, value in measures.items()}
    return with_struct_fields(ordered, longs).drop(words, lines, phrases)


def _find_boilerplate_lines(
    docs: DataFrame, host: str, key: Column, rules: QualityRules
) -> DataFrame:
    """The lines to remove from each document that has any. Only hashes are shuffled."""
    numbered = docs.select(
        key.alias("document"),
        xxhash64(host).alias("host"),
        posexplode(F.split(sanitize_text(), "\n")).alias("number", "text"),
    ).filter(col("text").rlike(WORD_PATTERN))
    hashed = numbered.withColumns(
        {
            "line": xxhash64(_normalize_line(col("text"))),
            "n_words": regexp_count("text", lit(WORD_PATTERN)),
        }
    )
    documents = count_distinct("document.content")
    with Workspace(docs.sparkSession, "line_frequency") as work:
        lines = work.store(hashed.drop("text"), "lines")
        hosts = Lookup.of(lines.groupBy("host").agg(documents.alias("host_documents")))
        recurring = (
            lines.groupBy("host", "line")
            .agg(documents.alias("documents"))
            .filter(col("documents") > rules.max_line_documents)
        )
        is_frequent = 100 * col("documents") > rules.max_line_percent * col(
            "host_documents"
        )
        rated = hosts.attach_to(recurring, ["host"], "inner").select(
            "host", "line", is_frequent.alias("is_frequent")
        )
        uses = work.store(
            _find_recurring_line_occurrences(lines, Lookup.of(rated)), "uses"
        )
        marked = Lookup.of(_find_boilerplate_notices(uses, rules)).attach_to(
            uses, ["host", "line"], "left"
        )
        return store(_select_lines_to_remove(marked, rules), "boilerplate")


def _find_recurring_line_occurrences(lines: DataFrame, recurring: Lookup) -> DataFrame:
    """Each use of a recurring line, with how much its document shares beside frequent lines."""
    is_frequent = col("is_frequent")
    n_words = col("n_words")
    shared = F.sum(when(~is_frequent, n_words).otherwise(0))
    body = F.sum(when(is_frequent, 0).otherwise(n_words))
    use = when(
        is_frequent.isNotNull(), struct("number", "line", "n_words", "is_frequent")
    )
    return (
        recurring.attach_to(lines, ["host", "line"], "left")
        .groupBy("host", "document")
        .agg(
            try_divide(100 * shared, body).alias("shared_percent"),
            collect_set(use).alias("uses"),
        )
        .select("host", "document", "shared_percent", inline("uses"))
    )


def _find_boilerplate_notices(uses: DataFrame, rules: QualityRules) -> DataFrame:
    """The lines of several words that recur in documents with little else in common."""
    content = col("document.content")
    is_independent = col("shared_percent") <= rules.max_shared_percent
    independent = count_if("is_independent")
    is_notice = (
        (F.max("n_words") >= rules.min_notice_words)
        & (independent > rules.max_line_documents)
        & (2 * independent > F.count("*"))
    )
    return (
        uses.filter(~col("is_frequent"))
        .groupBy("host", "line", content, is_independent.alias("is_independent"))
        .agg(F.max("n_words").alias("n_words"))
        .groupBy("host", "line")
        .agg(is_notice.alias("is_notice"))
        .filter("is_notice")
    )


def _select_lines_to_remove(uses: DataFrame, rules: QualityRules) -> DataFrame:
    """What each document loses: its frequent lines and, unless it is their source, its notices."""
    is_frequent = col("is_frequent")
    number = col("number")
    n_words = col("n_words")
    notice_words = F.sum(when(is_frequent, 0).otherwise(n_words))
    is_quoted = (notice_words >= rules.min_words) & (F.max("shared_percent") > 50)
    numbers = when(is_quoted, collect_list(when(is_frequent, number)))
    spared_words = when(is_quoted, notice_words).otherwise(0)
    return (
        uses.filter(is_frequent | col("is_notice"))
        .groupBy("document")
        .agg(
            sort_array(numbers.otherwise(collect_list(number))).alias("removed_lines"),
            (F.sum(n_words) - spared_words).alias("n_removed_words"),
        )
    )


def _normalize_line(line: Column) -> Column:
    unspaced = replace(lower(line), lit(" "))
    return regexp_replace(regexp_replace(unspaced, r"[\x09-\x0D]", ""), "[0-9]+", "0")


def _remove_lines(text: Column, numbers: Column) -> Column:
    def remaining(lines: Column) -> Column:
        kept = array_except(sequence(lit(0), size(lines) - 1), numbers)
        return array_join(transform(kept, lambda number: lines[number]), "\n")

    # As the argument of a lambda, the text is split once and not once for every line.
    return when(numbers.isNull(), text).otherwise(
        transform(array(F.split(text, "\n")), remaining)[0]
    )


def _build_sorted_trigrams(words: Column) -> Column:
    """Each run of three words with its ``place``, sorted so that equal runs are neighbours."""
    count = greatest(size(words) - (_REPEAT_WINDOW - 1), lit(0))
    shifted = [
        F.slice(words, shift + 1, count).alias(f"word{shift}")
        for shift in range(_REPEAT_WINDOW)
    ]
    places = F.slice(sequence(lit(0), count), 1, count).alias("place")
    return sort_array(arrays_zip(*shifted, places))


def _count_words_in_repeated_trigrams(phrases: Column) -> Column:
    def is_repeated(phrase: Column, index: Column) -> Column:
        def equals(other: Column) -> Column:
            same = lit(True)
            for shift in reversed(range(_REPEAT_WINDOW)):
                same &= phrase[f"word{shift}"] == other[f"word{shift}"]
            return same

        return equals(get(phrases, index - 1)) | equals(get(phrases, index + 1))

    places = F.filter(phrases, is_repeated).place
    covered = transform(
        places, lambda place: sequence(place, place + (_REPEAT_WINDOW - 1))
    )
    return size(array_distinct(flatten(covered)))
