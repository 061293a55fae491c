"""Regex-based detection of personal data (PII): entity types and their match offsets in a text."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    concat,
    concat_ws,
    contains,
    count,
    element_at,
    exists,
    forall,
    isnotnull,
    least,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    reverse,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from reelrank.llm import expressions as E
from reelrank.llm.corpus import KEY

WORD_CHARACTER = r"[\p{L}\p{M}\p{N}]"


@dataclass(frozen=True)
class EntityType:
    """A type of personal data, detected by the Java regex ``pattern`` and validated by ``valid``.

    ``identity`` normalises a match; matches with the same normalised value are the same entity.
    ``hint`` is a prefilter: only texts that contain this literal are searched.
    """

    name: str
    pattern: str
    hint: str = ""
    valid: Callable[[Column], Column] = isnotnull
    identity: Callable[[Column], Column] = lower


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _is_ip_address(match: Column) -> Column:
    octets = split(match, r"\.")
    return forall(
        octets, lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False))
    )


def _is_card_number(match: Column) -> Column:
    def luhn_value(digit: Column, index: Column) -> Column:
        scaled = digit.cast("int") * (1 + index % 2)
        return when(scaled > 9, scaled - 9).otherwise(scaled)

    digits = _extract_digits(match)
    values = transform(split(reverse(digits), ""), luhn_value)
    checksum = aggregate(values, lit(0), lambda acc, x: acc + x)
    return when(F.length(digits).between(14, 19), checksum % 10 == 0).otherwise(False)


def _is_phone_number(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(10, 15)


# The lookbehinds and possessive quantifiers do not change what matches. They keep the search linear
# and avoid stack overflows on very long runs of letters or digits.
_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
DEFAULT_ENTITY_TYPES = (
    EntityType(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
    ),
    EntityType("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", ".", _is_ip_address),
    EntityType(
        "card", r"[0-9](?:[\x20-]?[0-9])++", "", _is_card_number, _extract_digits
    ),
    EntityType(
        "phone", r"\+[0-9][\x20().0-9-]+[0-9]", "+", _is_phone_number, _extract_digits
    ),
)


def keyword_entity_type(name: str, keywords: Sequence[str]) -> EntityType:
    """Build a case-insensitive entity type from words or phrases, such as names or diagnoses."""
    escaped = (
        "".join(c if c.isalnum() else f"\\x{{{ord(c):x}}}" for c in keyword)
        for keyword in sorted(filter(None, keywords), key=len, reverse=True)
    )
    alternation = "|".join(escaped) or "(?!)"
    return EntityType(
        name, f"(?iu)(?<!{WORD_CHARACTER})(?:{alternation})(?!{WORD_CHARACTER})"
    )


def matches(entity_type: EntityType, context_chars: int) -> Column:
    """Return the leftmost, non-overlapping matches in ``text``, for :func:`locate_matches`.

    A valid match has an ``entity`` and a ``context``: the whole words within ``context_chars``
    characters of it, including any other matches. Invalid matches are included only so that the
    offsets of valid ones can be computed.
    """

    def build_match_structs(raw_matches: Column, gaps: Column) -> Column:
        def build_struct(match: Column, index: Column, segments: Column) -> Column:
            # Matches are never empty, so this many segments cover the context window. Slicing the
            # text by offset would rescan it from the start for every match.
            lookback = least(index, lit(context_chars + 1))
            is_valid = entity_type.valid(match)
            before = concat_ws(
                "", F.slice(segments, index - lookback + 1, lookback), gaps[index]
            )
            after = concat_ws("", F.slice(segments, index + 2, context_chars + 1))
            # Drop the word at each edge, as it may be truncated. The space padding protects that
            # word when the text is shorter than the window.
            left = F.right(concat(lit(" "), before), lit(context_chars + 1))
            right = F.left(concat(after, lit(" ")), lit(context_chars + 1))
            edge_word_pattern = rf"\A{WORD_CHARACTER}++|{WORD_CHARACTER}++\z"
            context = regexp_replace(concat_ws(" ", left, right), edge_word_pattern, "")
            return struct(
                lit(entity_type.name).alias("kind"),
                index.alias("number"),
                F.length(gaps[index]).alias("gap"),
                F.length(match).alias("length"),
                when(is_valid, entity_type.identity(match)).alias("entity"),
                when(is_valid, context).alias("context"),
            )

        def transform_matches(segments: Column) -> Column:
            return transform(
                raw_matches, lambda match, index: build_struct(match, index, segments)
            )

        return E.let(
            zip_with(gaps, raw_matches, lambda gap, match: concat_ws("", gap, match)),
            transform_matches,
        )

    def build_if_any_valid(raw_matches: Column) -> Column:
        structs = E.let(
            split(text, pattern), lambda gaps: build_match_structs(raw_matches, gaps)
        )
        return when(
            exists(raw_matches, lambda match: entity_type.valid(match)), structs
        )

    text = col("text")
    pattern = lit(entity_type.pattern)
    match_structs = E.let(regexp_extract_all(text, pattern, 0), build_if_any_valid)
    return coalesce(when(contains(text, lit(entity_type.hint)), match_structs), array())


def locate_matches(matches_df: DataFrame) -> DataFrame:
    """Return the valid rows of exploded :func:`matches`, with ``start`` and ``end`` in code points.

    Duplicate documents are deduplicated, with their count in ``rows``.
    """
    running_window = Window.partitionBy(KEY, "kind").orderBy("number")
    end = F.sum(col("gap") + col("length")).over(running_window).cast("int")
    return (
        matches_df.groupBy(*matches_df.columns)
        .agg(count("*").alias("rows"))
        .withColumn("end", end)
        .withColumn("start", col("end") - col("length"))
        .filter(col("entity").isNotNull())
        .drop("number", "gap", "length")
    )


def locate_words(docs: DataFrame) -> DataFrame:
    """Return each ``word`` with its ``start`` and ``end``, per distinct ``row_key`` and ``text``.

    Offsets are accumulated across short phrases and then within each phrase, which avoids shuffling
    one row per word.
    """
    word_pattern = f"[^{WORD_CHARACTER[1:-1]}]*+({WORD_CHARACTER}++)"
    phrases = regexp_extract_all("text", lit(rf"\G(?:{word_pattern}){{1,32}}+"), 0)
    length = F.length("phrase")
    offset = F.sum(length).over(Window.partitionBy(KEY).orderBy("number")) - length

    def append_end_offset(ends: Column, word: Column) -> Column:
        return array_append(ends, element_at(ends, -1) + F.length(word))

    padded_words, words = (
        regexp_extract_all("phrase", lit(word_pattern), group) for group in (0, 1)
    )
    ends = aggregate(padded_words, array("offset"), append_end_offset)
    end = col("ends")[col("place") + 1]
    return (
        docs.select(KEY, posexplode(phrases).alias("number", "phrase"))
        .distinct()
        .withColumn("offset", offset.cast("int"))
        .withColumn("ends", ends)
        .select(KEY, "ends", posexplode(words).alias("place", "word"))
        .select(KEY, "word", (end - F.length("word")).alias("start"), end.alias("end"))
    )
