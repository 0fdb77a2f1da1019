"""Detect benchmark contamination with a prefix-filtered set similarity join, in pure Spark SQL.

Each benchmark item is split into overlapping windows, and each window is a set of shingles with
offsets. A document span that contains ``required`` of a window's ``n`` shingles must contain at
least one of any ``n - required + 1`` of them. Only that prefix is joined, using the shingles that
are rarest in the corpus. Each match gives a candidate position for the window; if the window is
within the document's bounds, the candidate is verified by comparing words.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc_nulls_first,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    get,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from lakeprep.llm.expressions import (
    ascii_lower,
    count_matches,
    find_all,
    let,
    text_or_empty,
)
from lakeprep.operators.joins import broadcast_if_small, join_null_safe
from lakeprep.storage import stage

# ASCII letters and digits, plus all non-ASCII characters.
_WORD_PATTERN = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
_DOCUMENT_KEY_COLUMNS = ["doc_id", "text_hash"]


def find_contaminated_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 3,
    containment: float = 1.0,
) -> DataFrame:
    """Find passages in ``docs`` that match a window of ``benchmark`` (``item_id``, ``text``).

    Words are compared with ASCII letters lowercased, and ASCII punctuation is a separator. An item
    with fewer than ``window_words`` words is a single window. A window matches a span of equal
    length if at least the fraction ``containment`` of its shingles occur at the same offsets; 1
    requires an exact word match.

    Returns ``doc_id``, ``text_hash``, ``item_id``, ``first_word`` (0-based) and ``length``. Null
    and empty texts have no words and match nothing. Other columns are ignored.
    """
    if not 0 < containment <= 1:
        raise ValueError("containment must be above 0 and at most 1")
    item_windows = stage(
        _build_benchmark_windows(benchmark, window_words), "benchmark_windows"
    )
    shingles = _build_window_shingles(item_windows, shingle_words, containment)
    widths = [width for (width,) in shingles.select("width").distinct().collect()]
    doc_shingles = _build_document_shingles(
        docs, widths or [shingle_words], window_words
    )
    prefixes = stage(_select_rarest_shingles(shingles, doc_shingles), "window_prefixes")

    # Prefilter the corpus on hashes alone: they can be broadcast even when the windows are too large.
    probes = doc_shingles.join(
        broadcast_if_small(prefixes.select("shingle").distinct()), "shingle"
    )
    first_word = col("position") - col("offset")
    length = size("window")
    candidates = probes.join(broadcast_if_small(prefixes), "shingle").filter(
        (first_word >= 0) & (first_word + length <= col("n_words"))
    )
    span = F.slice("context", first_word - col("context_start") + 1, length)
    matches = candidates.filter(
        let(span, _count_aligned_shingles) >= col("required")
    ).select(
        *_DOCUMENT_KEY_COLUMNS,
        "window",
        first_word.alias("first_word"),
        length.alias("length"),
    )
    return matches.join(item_windows, "window").select(
        *_DOCUMENT_KEY_COLUMNS, "item_id", "first_word", "length"
    )


def measure_contamination(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`find_contaminated_passages` for each row of ``docs``.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words covered by any passage), ``item_ids`` (sorted
    as strings) and ``contaminated``. Rows with a duplicate or null ``doc_id`` are each evaluated on
    their own text. An item with a null ID counts towards ``n_hit`` but is omitted from
    ``item_ids``. Empty ``docs`` returns no rows, and an empty benchmark produces no hits.
    """
    covered_positions = sequence("first_word", col("first_word") + col("length") - 1)
    hits = passages.groupBy(*_DOCUMENT_KEY_COLUMNS).agg(
        size(array_distinct(flatten(collect_set(covered_positions)))).alias("n_hit"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    word_counts = docs.select(
        *_document_key(), count_matches(text_or_empty(), _WORD_PATTERN).alias("n_words")
    )
    return join_null_safe(word_counts, hits, _DOCUMENT_KEY_COLUMNS, "left").select(
        "doc_id",
        "n_words",
        zeroifnull("n_hit").cast("bigint").alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
        col("n_hit").isNotNull().alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Return the rows with no contaminated passage, preserving all columns and duplicates."""
    contaminated_keys = stage(
        passages.select(*_DOCUMENT_KEY_COLUMNS).distinct(), "contaminated_documents"
    )
    keyed_docs = docs.select(*_document_key(), struct("*").alias("row"))
    return join_null_safe(
        keyed_docs, broadcast_if_small(contaminated_keys), _DOCUMENT_KEY_COLUMNS, "anti"
    ).select("row.*")


def _document_key() -> list[Column]:
    return [col("doc_id"), xxhash64(text_or_empty()).alias("text_hash")]


def _normalized_words() -> Column:
    return find_all(ascii_lower(text_or_empty()), _WORD_PATTERN).alias("words")


def _hash_shingle(words_col: str, start_col: str, max_width: int) -> Column:
    """Hash ``width`` words. A collision only adds a false positive that verification rejects."""
    words = (
        when(col("width") > i, get(words_col, col(start_col) + i))
        for i in range(max_width)
    )
    return xxhash64("width", *words).alias("shingle")


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    items = benchmark.select(col("item_id").cast("string"), _normalized_words())
    starts = sequence(lit(1), greatest(size("words") - window_words + 1, lit(1)))
    windows = items.withColumn("start", explode(starts)).select(
        "item_id", F.slice("words", "start", window_words).alias("window")
    )
    return windows.filter(size("window") > 0).distinct()


def _build_window_shingles(
    item_windows: DataFrame, shingle_words: int, containment: float
) -> DataFrame:
    """Return one row per distinct window and shingle, capping shingle width at the window length."""
    width = least(size("window"), lit(shingle_words))
    n_shingles = size("window") - width + 1
    required = greatest(ceil(F.round(n_shingles * containment, 9)), lit(1))
    size_columns = {
        "width": width,
        "required": required,
        "prefix_size": n_shingles - required + 1,
    }
    windows = item_windows.select("window").distinct().withColumns(size_columns)
    window_offsets = windows.withColumn(
        "offset", explode(sequence(lit(0), n_shingles - 1))
    )
    return window_offsets.select("*", _hash_shingle("window", "offset", shingle_words))


def _build_document_shingles(
    docs: DataFrame, widths: list[int], window_words: int
) -> DataFrame:
    """Return one row per word and shingle width, with enough context to verify a window match."""
    last_position = greatest(size("words") - 1, lit(0))
    context_start = greatest(col("position") - window_words + 1, lit(0))
    return (
        docs.select(*_document_key(), _normalized_words())
        .withColumn("width", explode(lit(widths)))
        .withColumn("position", explode(sequence(lit(0), last_position)))
        .select(
            *_DOCUMENT_KEY_COLUMNS,
            "position",
            _hash_shingle("words", "position", max(widths)),
            size("words").alias("n_words"),
            context_start.alias("context_start"),
            F.slice("words", context_start + 1, 2 * window_words - 1).alias("context"),
        )
    )


def _select_rarest_shingles(shingles: DataFrame, doc_shingles: DataFrame) -> DataFrame:
    """Select each window's prefix, ranking its shingles by ascending corpus frequency."""
    benchmark_hashes = broadcast_if_small(shingles.select("shingle").distinct())
    counts = doc_shingles.join(benchmark_hashes, "shingle").groupBy("shingle").count()
    rank_window = Window.partitionBy("window").orderBy(
        asc_nulls_first("count"), "shingle", "offset"
    )
    ranked = shingles.join(counts, "shingle", "left").withColumn(
        "rank", row_number().over(rank_window)
    )
    prefixes = ranked.filter(
        (col("rank") <= col("prefix_size")) & col("count").isNotNull()
    )
    return prefixes.select("shingle", "window", "offset", "width", "required")


def _count_aligned_shingles(stretch: Column) -> Column:
    """Count the shingles of ``window`` that occur at the same offset in a span of equal length."""

    def matches_at(start: Column) -> Column:
        return F.slice(stretch, start, "width") == F.slice("window", start, "width")

    return size(
        F.filter(sequence(lit(1), size("window") - col("width") + 1), matches_at)
    )
