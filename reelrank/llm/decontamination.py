"""Detect and remove benchmark contamination in training documents using only Spark SQL functions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    broadcast,
    col,
    collect_set,
    concat,
    concat_ws,
    count_if,
    explode,
    flatten,
    greatest,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
)

from reelrank.limits import ConfigLimit
from reelrank.llm import corpus
from reelrank.llm import expressions as E
from reelrank.llm.bloom import BloomFilter
from reelrank.llm.corpus import KEY
from reelrank.operators import skew
from reelrank.sources.scratch import materialize

# Memory limit for one broadcast set of benchmark windows. For larger benchmarks, only the hashes
# are broadcast, as Bloom filters of this size, and the corpus is scanned once per filter.
BLOCK_BYTES = ConfigLimit("spark.reelrank.llm.benchmarkBlockBytes", 64 * 2**20)

# Every non-alphanumeric ASCII character is a word separator.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_ROW_BYTES, _WORD_BYTES = 96, 16
_FILTER_BYTES_PER_WINDOW = 2


def tokenize_words(text: Column | str) -> Column:
    """Split text into words, lowercasing ASCII letters only. Null yields an empty array."""
    return regexp_extract_all(
        E.ascii_lower(E.coalesce_text(text)), lit(f"[^{_SEPARATORS}]+"), 0
    )


def _word_hashes(words: Column | str) -> Column:
    return transform(words, lambda word: xxhash64(word))


def _benchmark_windows(benchmark: DataFrame, width: int) -> DataFrame:
    def sliding_windows(words: Column) -> Column:
        starts = sequence(lit(1), greatest(size(words) - width + 1, lit(1)))
        return transform(starts, lambda start: F.slice(words, start, width))

    window = explode(E.let(tokenize_words("text"), sliding_windows)).alias("window")
    item_windows = benchmark.select(col("item_id").cast("string").alias("item"), window)
    return item_windows.filter(size("window") > 0).distinct()


def _hash_windows(windows: DataFrame) -> DataFrame:
    distinct_windows = windows.groupBy("window").agg(collect_set("item").alias("items"))
    return distinct_windows.withColumn("hash", xxhash64(_word_hashes("window")))


def _build_probes(docs: DataFrame, widths: list[int]) -> DataFrame:
    """Compute the ``hash`` of each document's ``words`` for every window ``start`` and ``width``."""
    start = col("start")
    width = col("width")
    n_words = size("words")
    return (
        docs.select(corpus.row_key(), tokenize_words("text").alias("words"))
        .withColumn("hashes", _word_hashes("words"))
        .withColumn("width", explode(lit(widths)))
        .withColumn("start", explode(sequence(lit(0), n_words)))
        .withColumn("hash", xxhash64(F.slice("hashes", start + 1, width)))
        .withColumn("n_words", n_words.cast("long"))
        # Also probe the position after the last word, so every document produces at least one row.
        .withColumn("is_end", (start == n_words) & (width == widths[0]))
    )


def _probe_window() -> Column:
    return F.slice("words", col("start") + 1, col("width"))


def _match_with_broadcast(probes: DataFrame, hash_set: DataFrame) -> DataFrame:
    """Return end-of-document probes and probes that match a ``window``, verified without a shuffle."""
    is_hit = col("window").isNotNull() & (_probe_window() == col("window"))
    return probes.join(broadcast(hash_set), "hash", "left").filter(
        col("is_end") | is_hit
    )


def _match_with_bloom_filter(probes: DataFrame, hash_set: DataFrame) -> DataFrame:
    """Match probes against a benchmark of any size: Bloom filter first, then verify after a shuffle."""
    hash_set, max_bytes = materialize(hash_set), BLOCK_BYTES.of(probes)
    num_blocks = hash_set.count() * _FILTER_BYTES_PER_WINDOW // max_bytes + 1
    block = skew.hash_bucket(num_blocks, "hash")

    def scan_block(block_id: int) -> DataFrame:
        bloom_filter = BloomFilter.of(
            hash_set.filter(block == block_id), col("hash"), max_bytes
        )
        flagged = bloom_filter.mark(probes, col("hash"), "passes")
        candidates = flagged.filter(
            (col("passes") | col("is_end")) & (block == block_id)
        )
        columns = [
            KEY,
            "n_words",
            "is_end",
            "start",
            "hash",
            _probe_window().alias("probed"),
        ]
        return materialize(candidates.select(columns))

    candidates = reduce(DataFrame.union, map(scan_block, range(num_blocks)))
    hits = skew.salted_join(candidates.filter("NOT is_end"), hash_set, "hash").filter(
        "probed = window"
    )
    return hits.unionByName(candidates.filter("is_end"), allowMissingColumns=True)


def _find_overlaps(
    docs: DataFrame, benchmark: DataFrame, window_words: int
) -> DataFrame:
    """Return each distinct document's count of ``rows``, ``n_words``, and matched ``spans`` and ``items``."""
    windows = materialize(_benchmark_windows(benchmark, window_words))
    content_bytes = octet_length(concat_ws("", "item", "window"))
    size_estimate = F.sum(content_bytes + _WORD_BYTES * size("window") + _ROW_BYTES)
    total_bytes, widths = windows.agg(
        size_estimate, collect_set(size("window"))
    ).first()
    find_hits = (
        _match_with_broadcast
        if (total_bytes or 0) < BLOCK_BYTES.of(docs)
        else _match_with_bloom_filter
    )
    hits = find_hits(
        _build_probes(docs, sorted(widths) or [window_words]), _hash_windows(windows)
    )

    start, is_hit = col("start"), ~col("is_end")
    hits = hits.withColumn("span", when(is_hit, E.span(start, start + size("window"))))
    spans = collect_set("span")
    items = collect_set(when(is_hit, col("items")))
    return hits.groupBy(KEY, "n_words").agg(
        count_if("is_end").alias("rows"),
        E.merge_spans(spans).alias("spans"),
        sort_array(array_distinct(flatten(items))).alias("items"),
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Find the spans of each document that match the ``text`` of a benchmark item.

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter.
    Every document position is looked up by hash, and each match is verified word by word. Returns
    ``doc_id``, ``n_words``, the matched ``spans`` as word positions, the matched word count
    ``n_hit``, and the matched ``items`` as sorted ``item_id`` strings.

    Null and empty texts have no words, in either input. An item with a null id matches but is not
    listed, and duplicate items are listed once. Duplicate documents produce duplicate results, null
    document ids are kept, empty input produces no rows, and other columns are ignored.
    """
    return corpus.replicate_rows(
        _find_overlaps(docs, benchmark, window_words), "rows"
    ).select(
        col(KEY)["doc_id"].alias("doc_id"),
        "n_words",
        "spans",
        E.covered(col("spans")).alias("n_hit"),
        "items",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Drop the rows in which :func:`find_contamination` finds a match, leaving the rest unchanged."""
    return corpus.anti_join(
        docs, _find_overlaps(docs, benchmark, window_words).filter(size("spans") > 0)
    )


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Return all rows, with the words matched by :func:`find_contamination` removed from ``text``.

    Each word is removed along with its trailing separators, and the added ``cut_spans`` column
    records the removed spans. Texts without a match, including nulls, are unchanged.
    """
    hits = _find_overlaps(docs, benchmark, window_words).filter(size("spans") > 0)
    annotated = corpus.join_annotations(
        docs, hits.select(KEY, col("spans").alias("cut_spans"))
    )

    def join_remaining_words(words: Column) -> Column:
        clean_segments = transform(
            E.complement_spans(col("cut_spans"), size(words)),
            lambda gap: F.slice(words, gap["start"] + 1, gap["end"] - gap["start"]),
        )
        return array_join(flatten(clean_segments), "")

    words = regexp_extract_all("text", lit(f"[^{_SEPARATORS}]+[{_SEPARATORS}]*"), 0)
    cleaned_text = concat(
        regexp_extract("text", f"^[{_SEPARATORS}]*", 0),
        E.let(words, join_remaining_words),
    )
    text = when(col("cut_spans").isNull(), col("text")).otherwise(cleaned_text)
    return annotated.withColumn("text", text).withColumn(
        "cut_spans", E.coalesce_spans("cut_spans")
    )
