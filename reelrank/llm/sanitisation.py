"""Masking personal data and the words that give it away, with SQL functions only.

Masking an address is useless if the words around it still tell whose it is. A term *discloses* an
entity by the share of the entity's information content that their pointwise mutual information
supplies: at 1, whoever reads the term knows the entity. After Sánchez and Batet, "C-sanitized: a
privacy model for document redaction and sanitization" (2016).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    array_max,
    array_position,
    array_union,
    bit_xor,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    inline,
    least,
    left,
    lit,
    log,
    lower,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    upper,
    when,
    xxhash64,
)

from reelrank.llm import corpus, personal_data
from reelrank.llm import expressions as E
from reelrank.llm.bloom import BloomFilter
from reelrank.llm.corpus import KEY
from reelrank.llm.personal_data import DEFAULT_ENTITY_TYPES, WORD_CHARACTER, EntityType
from reelrank.operators import skew
from reelrank.sources.scratch import materialize

TERM = "term"

_ENTITY_KEYS = ["kind", "entity"]
_TEXT_KEY = "text_hash"
_SPANS_TYPE = "ARRAY<STRUCT<kind: STRING, start: INT, end: INT>>"

# A text with more recurring entities than this, such as an address list, counts as crowded.
_CROWD = 8


def initial(term: Column) -> Column:
    """A term's first character and a dot: a generalisation that needs no taxonomy."""
    return concat(left(term, lit(1)), lit("."))


@dataclass(frozen=True)
class SanitisationPolicy:
    """What is protected, and how strictly.

    A term co-occurs with an entity in every document that holds both. It is risky if it does so in
    ``min_texts`` different texts and its disclosure reaches ``max_disclosure``. One text is enough
    by default, since a name found nowhere but beside one address tells all about it. If an entity
    is in just one text, counts cannot tell its name from any other rare word there, so the term
    must also stand within ``reach`` characters of it. With None there is no such condition,
    and every rare word of such a text is masked. ``generalise`` maps a lower-case term to a broader
    one, or to null if there is none.
    """

    kinds: Sequence[EntityType] = DEFAULT_ENTITY_TYPES
    max_disclosure: float = 0.9
    min_texts: int = 1
    reach: int | None = 80
    generalise: Callable[[Column], Column] = initial


def _extract_terms(text: Column) -> Column:
    return array_distinct(
        regexp_extract_all(lower(text), lit(f"{WORD_CHARACTER}++"), 0)
    )


def _expand_terms(text: Column, policy: SanitisationPolicy) -> Column:
    """The distinct terms of a text and their generalisations."""

    def with_broader(terms: Column) -> Column:
        return array_union(
            terms, transform(terms, lambda term: policy.generalise(term))
        )

    return E.let(_extract_terms(text), with_broader)


def _find_mentions(docs: DataFrame, policy: SanitisationPolicy) -> DataFrame:
    each = [personal_data.matches(kind, policy.reach or 0) for kind in policy.kinds]
    keyed = docs.select(corpus.row_key(), "text")
    return materialize(
        personal_data.locate_matches(keyed.select(KEY, inline(concat(*each))))
    )


def _prefilter_terms(forms: DataFrame, wanted: DataFrame) -> DataFrame:
    """Ahead of a shuffle, drop the terms that a later join would.

    If the wanted terms are too many to broadcast, a Bloom filter of them lets a few others stay.
    """
    terms = materialize(wanted.select(TERM).distinct())
    if corpus.fits_broadcast(terms):
        return forms.join(broadcast(terms), TERM, "left_semi")
    known = BloomFilter.of(terms, xxhash64(TERM), corpus.BROADCAST_BYTES.of(terms))
    return known.mark(forms, xxhash64(TERM), "passes").filter("passes").drop("passes")


def _disclosure_score(n_both: Column, documents: int) -> Column:
    content = log(float(documents) / col("n_entity"))
    mutual = content + log(n_both / col("n_term"))
    return coalesce(try_divide(mutual, content), lit(0.0))


def _compute_entity_stats(holders: DataFrame, merged: bool) -> DataFrame:
    """Each entity's numbers of documents and of ``texts``, and the ``lead`` that stands for it.

    Entities of the very same texts mask terms in the same places, so they can be ``merged``.
    """
    text_set = struct(
        F.sum(col(_TEXT_KEY).cast("decimal(38)")), bit_xor(xxhash64(_TEXT_KEY))
    )
    counts = F.sum("rows").alias("n_entity"), count("*").alias("texts")
    entities = materialize(
        holders.groupBy(*_ENTITY_KEYS).agg(*counts, text_set.alias("text_set"))
    )
    if not merged:
        return entities.withColumn("lead", struct(*_ENTITY_KEYS))
    leads = entities.groupBy("text_set").agg(F.min(struct(*_ENTITY_KEYS)).alias("lead"))
    return materialize(skew.salted_join(entities, leads, "text_set"))


def _explode_terms(
    docs: DataFrame, holders: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """Every ``term`` of each distinct text of the holders."""
    texts = corpus.semi_join(docs, holders).select("text").distinct()
    forms = _expand_terms(col("text"), policy).alias(TERM)
    listed = materialize(texts.select(xxhash64("text").alias(_TEXT_KEY), forms))
    return listed.withColumn(TERM, explode(TERM)).filter(col(TERM).isNotNull())


def _find_skewed_texts(holders: DataFrame) -> DataFrame | None:
    """Per entity, the most crowded of its texts, unless it is the rarest entity there; if any.

    Such a text need not pair the entity with all its terms. A term that meets the entity only
    there tells at least as much about that rarest one, and any other is paired with it elsewhere.
    """
    rarest = F.min(struct("n_entity", *_ENTITY_KEYS)).alias("rarest")
    crowds = holders.groupBy(_TEXT_KEY).agg(count("*").alias("crowd"), rarest)
    crowds = materialize(crowds.filter(col("crowd") > _CROWD))
    if crowds.isEmpty():
        return None
    others = skew.salted_join(holders, crowds, _TEXT_KEY)
    others = others.filter(col("rarest") != struct("n_entity", *_ENTITY_KEYS))
    homes = others.groupBy(*_ENTITY_KEYS).agg(
        F.max(struct("crowd", _TEXT_KEY, "rows")).alias("home")
    )
    return materialize(homes.select(*_ENTITY_KEYS, f"home.{_TEXT_KEY}", "home.rows"))


def _add_skewed_text_counts(
    pairs: DataFrame, homes: DataFrame, forms: DataFrame
) -> DataFrame:
    """Add to the counts of each pair its entity's home, if the term occurs there too."""
    housed = materialize(
        skew.salted_join(materialize(pairs), homes, _ENTITY_KEYS, "left")
    )
    met = skew.salted_join(
        housed, forms.withColumn("met", lit(1)), [_TEXT_KEY, TERM], "left"
    )
    counts = {"n_both": col("met") * col("rows"), "texts": col("met")}
    counts = {name: col(name) + coalesce(more, lit(0)) for name, more in counts.items()}
    return met.withColumns(counts).select(*pairs.columns)


def _compute_disclosures(
    docs: DataFrame,
    mentions: DataFrame,
    policy: SanitisationPolicy,
    to_mask: bool = False,
) -> DataFrame:
    """All pairs of an entity and a term or, ``to_mask``, only those that can change a text."""
    documents = docs.count()
    holders = mentions.select(KEY, "rows", *_ENTITY_KEYS).distinct()
    holders = holders.groupBy(*_ENTITY_KEYS, col(KEY)[_TEXT_KEY].alias(_TEXT_KEY))
    holders = materialize(
        holders.agg(F.sum("rows").alias("rows"), F.min(KEY).alias(KEY))
    )
    entities = _compute_entity_stats(holders, merged=to_mask)

    needs_nearness = (col("texts") == 1) & lit(policy.reach is not None)
    single = entities.filter(needs_nearness)
    contexts = skew.salted_join(
        mentions.select(*_ENTITY_KEYS, "context"), single, _ENTITY_KEYS
    )
    form = explode(_expand_terms(col("context"), policy)).alias(TERM)
    near = contexts.select("lead.*", "n_entity", "texts", form).filter(
        col(TERM).isNotNull()
    )
    near = materialize(near.distinct()).withColumn("n_both", col("n_entity"))

    is_lead = col("lead") == struct(*_ENTITY_KEYS)
    recurring = entities.filter(~needs_nearness & is_lead).select(
        *_ENTITY_KEYS, "n_entity"
    )
    holders = materialize(skew.salted_join(holders, recurring, _ENTITY_KEYS))
    forms = _explode_terms(docs, holders, policy)

    everywhere = docs.select(explode(_expand_terms(col("text"), policy)).alias(TERM))
    wanted = forms.select(TERM).union(near.select(TERM))
    terms = materialize(
        _prefilter_terms(everywhere, wanted).groupBy(TERM).count().toDF(TERM, "n_term")
    )

    if (homes := _find_skewed_texts(holders) if to_mask else None) is not None:
        holders = materialize(
            holders.join(homes, [*_ENTITY_KEYS, _TEXT_KEY], "left_anti")
        )
    shared = skew.salted_join(skew.salted_join(forms, terms, TERM), holders, _TEXT_KEY)
    if to_mask:
        # A term that falls short even if all the entity's documents have it needs no count.
        at_best = _disclosure_score(least("n_entity", "n_term"), documents)
        shared = shared.filter(at_best >= policy.max_disclosure)
    counts = F.sum("rows").alias("n_both"), count("*").alias("texts")
    pairs = shared.groupBy(*_ENTITY_KEYS, TERM, "n_term", "n_entity").agg(*counts)
    return (
        (pairs if homes is None else _add_skewed_text_counts(pairs, homes, forms))
        .unionByName(skew.salted_join(near, terms, TERM))
        .filter(col("texts") >= policy.min_texts)
        .select(*_ENTITY_KEYS, TERM, "n_both", "n_term", "n_entity")
        .withColumn("disclosure", _disclosure_score(col("n_both"), documents))
    )


def measure_disclosure(
    docs: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """The ``disclosure`` of each ``kind`` and ``entity`` by each ``term`` that co-occurs with it.

    It rests on counts of documents over the whole corpus: ``n_both``, ``n_term`` and ``n_entity``.
    An entity that is in every document holds no information, and its disclosure is 0.
    """
    return _compute_disclosures(docs, _find_mentions(docs, policy), policy)


def _find_disclosing_spans(
    docs: DataFrame, mentions: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """Where a term discloses an entity of its own document, and the term's ``replacement``."""
    risky = _compute_disclosures(docs, mentions, policy, to_mask=True)
    risky = risky.filter(col("disclosure") >= policy.max_disclosure).select(
        *_ENTITY_KEYS, TERM
    )
    risky = materialize(risky)
    held = mentions.select(KEY, *_ENTITY_KEYS)

    holders = corpus.semi_join(docs, mentions).select(corpus.row_key(), "text")
    words = (
        personal_data.locate_words(holders).withColumn(TERM, lower("word")).drop("word")
    )
    words = materialize(_prefilter_terms(words, risky)).withColumnRenamed(TERM, "word")

    # Joined by term, as a term can disclose few entities, but an entity has any number of terms.
    broader = policy.generalise(col("word"))
    forms = words.withColumn(TERM, explode(array("word", broader)))
    telling = skew.salted_join(forms, risky, TERM).join(
        held, [KEY, *_ENTITY_KEYS], "left_semi"
    )
    safe = when(~array_contains("telling", broader), broader)
    return (
        telling.groupBy(*words.columns)
        .agg(collect_set(TERM).alias("telling"))
        .filter(array_contains("telling", col("word")))
        .withColumns(
            {"kind": lit(TERM), "replacement": coalesce(safe, lit("[REMOVED]"))}
        )
    )


def _mask_spans(text: Column, spans: Column) -> Column:
    def rewrite(characters: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            return array_join(F.slice(characters, start + 1, end - start), "")

        def upto_end(span: Column) -> Column:
            apart = concat(between(span["covered"], span["start"]), span["replacement"])
            return when(span["start"] >= span["covered"], apart)

        tail = between(array_max(spans["end"]), size(characters))
        return concat(array_join(transform(spans, upto_end), ""), tail)

    return when(spans.isNull(), text).otherwise(E.let(split(text, ""), rewrite))


def sanitise(
    docs: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Add the ``private_spans`` of each text and its ``sanitised`` form.

    Every entity of the policy's kinds becomes a span and is replaced by its kind, as in [EMAIL].
    In the documents that hold an entity, so does every term that discloses it, ties included, as a
    span of kind ``term``: it is generalised, or removed if even that would tell. Documents without
    personal data are left alone. Spans count code points and are ordered by start, then by the
    order of the kinds. Spans of different kinds may overlap, and are then masked as one.

    A null or empty text has no spans and stays as it is. Texts are searched whole. Repeated rows
    count as documents but as one text, and give repeated results. Null ids are kept, and no rows
    give none. Input columns named like the two added ones are replaced, and all others are kept.
    """
    texts = docs.select("doc_id", "text")
    mentions = _find_mentions(texts, policy)
    columns = [KEY, "kind", "start", "end", "replacement"]
    label = concat(lit("["), upper("kind"), lit("]"))
    spans = mentions.withColumn("replacement", label).select(columns)
    spans = spans.union(_find_disclosing_spans(texts, mentions, policy).select(columns))

    rank = array_position(
        lit([kind.name for kind in policy.kinds] + [TERM]), col("kind")
    )
    earlier = Window.partitionBy(KEY).orderBy("start", "rank")
    covered = F.max("end").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    span = struct("start", "rank", "kind", "end", "covered", "replacement")
    ordered = (
        spans.withColumn("rank", rank)
        .withColumn("covered", coalesce(covered, lit(0)))
        .filter((col("kind") != TERM) | (col("end") > col("covered")))
        .groupBy(KEY)
        .agg(sort_array(collect_list(span)).alias("private_spans"))
    )
    found = col("private_spans")
    public = transform(found, lambda s: struct(s["kind"], s["start"], s["end"])).cast(
        _SPANS_TYPE
    )
    masked = corpus.join_annotations(docs, ordered).withColumn(
        "sanitised", _mask_spans(col("text"), found)
    )
    return masked.withColumn(
        "private_spans", coalesce(public, array().cast(_SPANS_TYPE))
    )
