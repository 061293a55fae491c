"""License detection for a file tree, using only built-in Spark SQL functions.

License files and notices in other files are matched against templates by TF-IDF cosine similarity.
A file without its own notice inherits from the nearest license file at or above its directory.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_prepend,
    arrays_overlap,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    explode_outer,
    expr,
    flatten,
    get,
    greatest,
    inline,
    lit,
    log,
    lower,
    max_by,
    min_by,
    regexp_extract_all,
    replace,
    sequence,
    sha2,
    size,
    split,
    sqrt,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from reelrank.llm import corpus
from reelrank.llm import expressions as E
from reelrank.llm.corpus import KEY
from reelrank.llm.license_locator import build_prefilter_pattern
from reelrank.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from reelrank.operators import skew
from reelrank.sources.scratch import materialize
from reelrank.sources.small_tables import create_small_table

# Reported when a license file, or a file that declares a license, matches no template.
UNRECOGNISED = "NOASSERTION"

_LICENSE_FILE_PATTERN = r"(^|/)(?i:(un)?licen[cs]e|copying)([-_][^/.]*(\.[0-9]+)*)?(\.(txt|md|rst|[A-Z][A-Z0-9-]+))?\z"
_DECLARATION_PATTERN = (
    r"spdx-license-identifier:|licensed\s++under\b"
    r"|(?:released|distributed)\s++under\b[^.]{0,80}\blicense\b"
)
# Keywords used to group the lines and paragraphs that belong to the same notice.
_LEGAL_KEYWORDS = (
    "licens",
    "licenc",
    "copyright",
    "rights reserved",
    "public domain",
    "permission",
    "warrant",
    "redistribut",
    "free software",
    "applicable law",
    "creative commons",
    "cc by",
    "cc0",
)
# Phrases may wrap across lines, so allow line breaks and comment markers between words.
_LEGAL_PATTERN = "|".join(
    phrase.replace(" ", r"[^\p{L}\p{N}]++") for phrase in _LEGAL_KEYWORDS
)
# Lines with no letters or digits, such as a bare comment marker, separate header paragraphs.
_PARAGRAPH_BREAK_PATTERN = r"\n(?:[^\p{L}\p{N}\n]*+\n)++"
# Matches a block comment, or consecutive lines that start with the same comment marker.
_COMMENT_BLOCK_PATTERN = (
    r"(?msd)^[ \t]*+(?:/\*.*?(?:\*/|\z)|<!--.*?(?:-->|\z)|(\"{3}|'{3}).*?(?:\1|\z)"
    r"|(//|--|[#*;%!'])[^\n]*+(?:\n[ \t]*+\2[^\n]*+)*+)"
)
_TERM_PATTERN = r"[0-9]++(?:\.[0-9]++)*+|\p{L}++"
_NOTICE_KEY = "notice_hash"


def _normalize_spelling(text: Column) -> Column:
    return replace(lower(text), lit("licence"), lit("license"))


def _declares_license(text: Column) -> Column:
    return lower(text).contains("licen") & _normalize_spelling(text).rlike(
        _DECLARATION_PATTERN
    )


def _has_legal_keywords(text: Column) -> Column:
    return lower(text).rlike(_LEGAL_PATTERN)


def _extract_legal_passages(text: Column) -> Column:
    """Extract paragraphs containing legal keywords, both individually and as consecutive runs.

    A license grant can continue into a paragraph with no keywords, so each run is also emitted with
    the following paragraph appended.
    """

    def merge_adjacent(masked_paragraphs: Column) -> Column:
        return split(array_join(masked_paragraphs, "\n", ""), r"\n{2,}+")

    def build_passages(paragraphs: Column, legal_paragraphs: Column) -> Column:
        def keep_legal_or_trailing(paragraph: Column, i: Column) -> Column:
            trailing = when(
                get(legal_paragraphs, i - 1).isNotNull(), concat(paragraph, lit("\n"))
            )
            return coalesce(legal_paragraphs[i], trailing)

        passages = concat(
            legal_paragraphs,
            merge_adjacent(legal_paragraphs),
            merge_adjacent(transform(paragraphs, keep_legal_or_trailing)),
        )
        return F.filter(passages, lambda passage: passage != "")

    def extract_passages(paragraphs: Column) -> Column:
        legal_paragraphs = transform(
            paragraphs, lambda p: when(_has_legal_keywords(p), p)
        )
        return E.let(legal_paragraphs, lambda bound: build_passages(paragraphs, bound))

    return E.let(split(text, _PARAGRAPH_BREAK_PATTERN), extract_passages)


def _extract_headers(text: Column) -> Column:
    """Extract the lines, passages and comment blocks that contain legal keywords."""

    def append_passages(blocks: Column) -> Column:
        return concat(
            blocks,
            flatten(transform(array_append(blocks, text), _extract_legal_passages)),
        )

    lines = F.filter(split(text, "\n"), _has_legal_keywords)
    lines = E.let(
        lines,
        lambda legal_lines: array_prepend(legal_lines, array_join(legal_lines, "\n")),
    )
    comments = F.filter(
        regexp_extract_all(text, lit(_COMMENT_BLOCK_PATTERN), 0), _has_legal_keywords
    )
    return concat(lines, E.let(comments, append_passages))


def _extract_notices(
    text: Column, is_license_file: Column, prefilter_pattern: str
) -> Column:
    """Extract a file's candidate notices: its individual segments and its combined legal text.

    Segments that fail ``prefilter_pattern`` are dropped because they cannot match any template.
    """

    def passes_prefilter(segment: Column) -> Column:
        return _normalize_spelling(segment).rlike(prefilter_pattern)

    comments = regexp_extract_all(text, lit(_COMMENT_BLOCK_PATTERN), 0)
    segments = concat(
        split(text, "\n"),
        split(text, _PARAGRAPH_BREAK_PATTERN),
        comments,
        _extract_headers(text),
    )
    paragraphs = array_prepend(
        F.filter(split(text, r"\n[ \t\r]*+\n"), passes_prefilter), text
    )
    notices = when(is_license_file, array_distinct(paragraphs))
    return notices.when(
        passes_prefilter(text), F.filter(array_distinct(segments), passes_prefilter)
    )


def _term_frequencies(notices_df: DataFrame, *keys: str) -> DataFrame:
    """Compute the sublinear term frequency of each unigram and bigram in each ``notice``."""

    def append_bigrams(words: Column) -> Column:
        bigrams = transform(
            words, lambda word, i: concat(word, lit(" "), get(words, i + 1))
        )
        return concat(words, array_compact(bigrams))

    terms = E.let(
        regexp_extract_all(_normalize_spelling(col("notice")), lit(_TERM_PATTERN), 0),
        append_bigrams,
    )
    grouped = notices_df.select(*keys, explode(terms).alias("term")).groupBy(
        *keys, "term"
    )
    return grouped.agg((1 + log(count("*"))).alias("tf"))


def _template_vectors(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Return one row per ``term`` with its ``idf`` and ``weight`` in each template's unit vector.

    The ``names`` flag marks a template's identifying terms: bigrams that contain one of its
    highest-IDF words or, for a single-word template, the word itself.
    """
    rows = [(template_id, *template) for template_id, template in enumerate(templates)]
    templates_df = create_small_table(
        spark, rows, "template INT, license STRING, notice STRING"
    )
    num_licenses = len({name for name, _ in templates})
    license_freq = size(collect_set("license").over(Window.partitionBy("term")))
    tf_idf = col("tf") * col("idf")
    template_window = Window.partitionBy("template")
    is_bigram = col("term").contains(" ")
    word_idf = when(~is_bigram, col("idf"))
    rarest_words = collect_set(when(word_idf == col("highest"), col("term"))).over(
        template_window
    )
    is_phrase = is_bigram | (count("*").over(template_window) == 1)
    return (
        _term_frequencies(templates_df, "template", "license")
        .withColumn("idf", 1 + log(num_licenses / license_freq))
        .withColumn(
            "weight", tf_idf / sqrt(F.sum(tf_idf * tf_idf).over(template_window))
        )
        .withColumn("highest", F.max(word_idf).over(template_window))
        .withColumn(
            "names", is_phrase & arrays_overlap(split("term", " "), rarest_words)
        )
        .groupBy("term", "idf")
        .agg(
            collect_list(struct("template", "license", "weight", "names")).alias(
                "postings"
            )
        )
    )


def _build_prefilter(vectors: DataFrame, min_cosine: float) -> str:
    rows_by_template = defaultdict(list)
    for row in vectors.select("term", inline("postings")).collect():
        rows_by_template[row.template].append(row)
    return build_prefilter_pattern(rows_by_template.values(), min_cosine)


def _match_templates(
    notices: DataFrame, vectors: DataFrame, min_cosine: float
) -> DataFrame:
    """Return the best ``license`` and its ``cosine`` for each distinct notice that has a match."""
    # Out-of-vocabulary terms, such as author names, get the minimum IDF but still add to the norm.
    # They are collapsed into a single component with the same norm.
    tf_idf = col("tf") * coalesce("idf", lit(1.0))
    norm = sqrt(F.sum(col("own") ** 2).over(Window.partitionBy(_NOTICE_KEY)))
    sort_key = struct(col("license") == ALL_RIGHTS_RESERVED, -col("cosine"), "license")
    # All remaining steps are partitioned by notice, so individual terms are never shuffled.
    return (
        _term_frequencies(
            notices.groupBy(_NOTICE_KEY).agg(F.min("notice").alias("notice")),
            _NOTICE_KEY,
        )
        .join(broadcast(vectors.select("term", "idf")), "term", "left")
        .groupBy(_NOTICE_KEY, when(col("idf").isNotNull(), col("term")).alias("term"))
        .agg(sqrt(F.sum(tf_idf**2)).alias("own"))
        .withColumn("own", col("own") / norm)
        .join(broadcast(vectors), "term")
        .select(_NOTICE_KEY, "own", inline("postings"))
        .groupBy(_NOTICE_KEY, "template", "license")
        .agg(
            expr("round(sum(own * weight), 9) AS cosine"),
            bool_or("names").alias("is_named"),
        )
        .filter(col("is_named") & (col("cosine") >= min_cosine))
        .groupBy(_NOTICE_KEY)
        .agg(min_by(struct("license", "cosine"), sort_key).alias("best"))
        .select(_NOTICE_KEY, "best.*")
    )


def _best_grant() -> Column:
    """Aggregate to the best ``grant``: recognized, not all-rights-reserved, then highest cosine."""
    license_id = col("grant.license")
    cosine = col("grant.license_cosine")
    sort_key = struct(
        cosine.isNull(), license_id == ALL_RIGHTS_RESERVED, -cosine, "grant"
    )
    return min_by("grant", sort_key).alias("grant")


def _parent_dirs(path: Column) -> Column:
    """Return the directory components of a file path."""
    parts = F.filter(split(path, "/"), lambda part: ~part.isin("", "."))
    return F.slice(parts, 1, greatest(size(parts) - 1, lit(0)))


def _resolve_inherited_grants(folders: DataFrame, grants: DataFrame) -> DataFrame:
    """Resolve each ``folder`` to its own ``grant`` or that of its nearest ancestor with one."""
    depth = explode(sequence(lit(0), size("folder"))).alias("depth")
    ancestors = folders.select("folder", depth).withColumn(
        "home", F.slice("folder", 1, col("depth"))
    )
    ancestor_grants = skew.salted_join(
        ancestors, grants.withColumnRenamed("folder", "home"), "home"
    )
    return ancestor_grants.groupBy("folder").agg(
        max_by("grant", "depth").alias("inherited")
    )


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_cosine: float = 0.55,
) -> DataFrame:
    """Add the effective ``license`` of each file, given its ``path`` and ``text``.

    ``templates`` holds (license name, text) pairs. License files such as LICENSE or COPYING are
    matched both in full and by paragraph. For other files, the candidates are every line, paragraph
    and comment block, runs of paragraphs with legal keywords, and all lines with legal keywords
    combined. The best match is used, and a match must share a bigram with the template that
    includes one of the template's highest-IDF words. IDF is computed over the template licenses, so
    a match does not depend on any other file's text. Also adds ``license_cosine``, ``license_path``
    (the file that declares the license) and ``license_origin`` (``own``, ``inherited`` or
    ``none``). When the origin is ``none``, the other three columns are null.

    A named license takes precedence over "all rights reserved"; remaining ties are broken by name,
    then by path. An unrecognized license file, even an empty one, still overrides those in parent
    directories. A file that declares an unrecognized license does not inherit one either. Null text
    has no notice, long text is not truncated, and a null path has no ancestors. Duplicate rows give
    duplicate results, and empty input gives empty output. Input columns with the same names as the
    four output columns are overwritten; all others are preserved.
    """
    text = E.coalesce_text("text")
    path = col("path")
    key = struct(path, xxhash64("text").alias("text_hash")).alias(KEY)
    is_license_file = coalesce(path.rlike(_LICENSE_FILE_PATTERN), lit(False))
    folder = _parent_dirs(path).alias("folder")
    applies_to_folder = is_license_file.alias("rules")
    vectors = materialize(_template_vectors(files.sparkSession, templates))
    notices = _extract_notices(
        text, col("rules"), _build_prefilter(vectors, min_cosine)
    )
    declares_license = (is_license_file | _declares_license(text)).alias("declares")
    scanned_df = files.select(key, folder, applies_to_folder, declares_license, "text")
    scanned_df = scanned_df.withColumn("notice", explode_outer(notices)).drop("text")
    scanned_df = materialize(scanned_df).withColumn(
        _NOTICE_KEY, unhex(sha2("notice", 256))
    )

    notices_df = scanned_df.filter(col("notice").isNotNull())
    matches = _match_templates(notices_df, vectors, min_cosine)
    grant = struct(
        coalesce("license", lit(UNRECOGNISED)).alias("license"),
        col("cosine").alias("license_cosine"),
        col(KEY)["path"].alias("license_path"),
    )
    declared_df = skew.salted_join(
        notices_df.drop("notice"), materialize(matches), _NOTICE_KEY
    )
    declared_df = declared_df.unionByName(
        scanned_df.filter("declares").drop("notice"), allowMissingColumns=True
    )
    declared_df = declared_df.withColumn("grant", grant).groupBy(KEY, "folder", "rules")
    declared_df = materialize(declared_df.agg(_best_grant()))

    folder_grants = declared_df.filter("rules").groupBy("folder").agg(_best_grant())
    file_folders = scanned_df.select(KEY, "folder").filter(col("folder").isNotNull())
    nearest_grants = _resolve_inherited_grants(
        materialize(file_folders.select("folder").distinct()),
        materialize(folder_grants),
    )
    inherited_df = skew.salted_join(file_folders, materialize(nearest_grants), "folder")

    def tag_origin(df: DataFrame, grant_col: str, origin: str) -> DataFrame:
        tagged_grant = col(grant_col).withField("license_origin", lit(origin))
        return df.select(KEY, tagged_grant.alias("claim"))

    resolved_df = (
        tag_origin(declared_df, "grant", "own")
        .union(tag_origin(inherited_df, "inherited", "inherited"))
        .groupBy(KEY)
        .agg(max_by("claim", col("claim.license_origin") == "own").alias("claim"))
        .select(KEY, "claim.*")
    )
    annotated_df = corpus.join_annotations(files, resolved_df, key)
    return annotated_df.withColumn(
        "license_origin", coalesce("license_origin", lit("none"))
    )
