"""Mixing the sources of a corpus to target weights, with SQL functions only.

A source's target fixes how often each of its documents is expected in the mix, say 1.4 times. The
fractions are settled by pivotal rounding (Deville and Tillé, 1998), weighted by size: unlike
independent draws, it keeps the source's total to within one document.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    create_map,
    explode,
    floor,
    get,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_count,
    shiftrightunsigned,
    sort_array,
    struct,
    to_json,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from reelrank.llm import corpus
from reelrank.llm import expressions as E
from reelrank.llm.corpus import KEY
from reelrank.operators import skew
from reelrank.operators.ordering import add_row_numbers, add_running_totals
from reelrank.sources.scratch import materialize

# Adds a ``weight`` of zero or more to a table with one row per ``source``.
WeightFn = Callable[[DataFrame], DataFrame]

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def round_robin_weights(*weights: float) -> WeightFn:
    """Deal the weights out to the sources in order of their names, null last, over and over."""

    def weigh(sources: DataFrame) -> DataFrame:
        order = [asc_nulls_last("source")]
        placed = add_row_numbers(
            sources.withColumn("all", lit(0)), ["all"], order, "place"
        )
        weight = get(
            lit([float(w) for w in weights]), (col("place") - 1) % len(weights)
        )
        return placed.withColumn("weight", weight).drop("all", "place")

    return weigh


def named_weights(weights: Mapping[str | None, float], others: float = 0.0) -> WeightFn:
    """Give the named sources their weights, and every other source ``others``."""

    def weigh(sources: DataFrame) -> DataFrame:
        named = [
            (name, float(weight))
            for name, weight in weights.items()
            if name is not None
        ]
        table = create_map(*(lit(part) for pair in named for part in pair))
        known = try_element_at(table.cast("map<string, double>"), col("source"))
        unnamed = when(col("source").isNull(), float(weights.get(None, others)))
        return sources.withColumn(
            "weight", coalesce(known, unnamed, lit(float(others)))
        )

    return weigh


def compute_source_targets(
    sources: DataFrame, total_share: float, max_repeats: float
) -> DataFrame:
    """Add the ``target`` of each source, given its ``source_size`` and ``weight``.

    The sources share ``total_share`` times their combined size by weight. None gets more than
    ``max_repeats`` times its own size; what it cannot take goes to the others, again by weight.
    """
    sources = materialize(sources)
    size = col("source_size")
    weight = col("weight")
    all_sizes, all_weights = sources.agg(F.sum(size), F.sum(weight)).first()
    # Sources fill up in order of size per weight. Assuming that just those before some source are
    # full never overstates the words per weight, and is exact for the first that is not full.
    ordered = add_running_totals(
        sources.filter(weight > 0).withColumn("all", lit(0)),
        ["all"],
        [size / weight, "source"],
        {"sizes": size, "weights": weight},
    )
    words_left = total_share * (all_sizes or 0) - max_repeats * (col("sizes") - size)
    weight_left = greatest((all_weights or 0) - col("weights") + weight, weight)
    per_weight = ordered.agg(F.max(words_left / weight_left)).first()[0] or 0.0
    return sources.withColumn(
        "target", F.least(size * float(max_repeats), weight * per_weight)
    )


def _run_pivotal_round(units: Column, seed: int, level: int) -> Column:
    """Let the units meet in turn: the keys that ``won`` a copy, and the one unit still ``open``.

    A unit holds ``mass`` between 0 and its ``size``. Of two, one takes mass from the other until
    it is full or the other is empty, with odds that leave both expectations as they were.
    """

    def state(unit: Column, mass: Column, won: Column) -> Column:
        held = struct(
            unit["size"].alias("size"), unit[KEY].alias(KEY), mass.alias("mass")
        )
        return struct(held.alias("open"), won.alias("won"))

    def meet(so_far: Column, new: Column) -> Column:
        held, won = so_far["open"], so_far["won"]
        mass = held["mass"] + new["mass"]
        gain = F.least(held["size"] - held["mass"], new["mass"])
        loss = F.least(held["mass"], new["size"] - new["mass"])
        draw = (
            shiftrightunsigned(xxhash64(lit(seed), lit(level), new[KEY]), 11) / 2.0**53
        )

        def transfer(taker: Column, giver: Column) -> Column:
            filled = state(giver, mass - taker["size"], array_append(won, taker[KEY]))
            return when(mass >= taker["size"], filled).otherwise(
                state(taker, mass, won)
            )

        held_takes = draw * (gain + loss) < loss
        return when(held_takes, transfer(held, new)).otherwise(transfer(new, held))

    start = state(units[0], units[0]["mass"], F.slice(units[KEY], 1, 0))
    return aggregate(F.slice(units, 2, F.size(units)), start, meet)


def pivotal_sample(units: DataFrame, seed: int, fan_in: int) -> DataFrame:
    """The keys of the units that are rounded up.

    A unit has a ``row_key``, a positive ``size``, a ``chance`` and a ``pool`` of ``members`` units.
    Units are hashed into leaves of about ``fan_in``, and each node of the tree above them settles
    what ``fan_in`` nodes left open. A pool's last open unit goes to the nearer side, so the size
    that it wins is within half that unit of the expected.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    size = col("size").cast("double")
    nodes = ceil(col("members") / fan_in)
    units = units.select(
        "pool",
        nodes.alias("nodes"),
        pmod(xxhash64(lit(seed), KEY), nodes).alias("node"),
        struct(size.alias("size"), KEY, (size * col("chance")).alias("mass")).alias(
            "open"
        ),
    )
    winners, is_root = [], col("nodes") == 1
    while True:
        # Large units meet first, which tends to leave a small one open.
        gathered = units.groupBy("pool", "nodes", "node").agg(
            sort_array(collect_list("open"), asc=False).alias("units")
        )
        outcome = inline(array(_run_pivotal_round(col("units"), seed, len(winners))))
        settled = materialize(gathered.select("pool", "nodes", "node", outcome))
        rounds_up = is_root & (2 * col("open.mass") >= col("open.size"))
        won = when(rounds_up, array_append("won", col("open")[KEY])).otherwise(
            col("won")
        )
        winners.append(settled.select(explode(won).alias(KEY)))
        units = settled.filter(~is_root).select(
            "pool",
            ceil(col("nodes") / fan_in).alias("nodes"),
            floor(col("node") / fan_in).alias("node"),
            "open",
        )
        if units.isEmpty():
            return reduce(DataFrame.union, winners)


def _unit_key() -> Column:
    content = xxhash64(col("source").isNull(), "source", "text").alias("text_hash")
    return struct(col("doc_id").cast("long").alias("doc_id"), content).alias(KEY)


def _plan_units(
    docs: DataFrame,
    weights: WeightFn,
    total_share: float = 1.0,
    max_repeats: float = 2.0,
    seed: int = 0,
    fan_in: int = 256,
) -> DataFrame:
    size = (
        regexp_count(E.coalesce_text("text"), lit(_WORD_PATTERN))
        .cast("long")
        .alias("size")
    )
    # As a struct, the null source joins like any other.
    sized = docs.select(_unit_key(), struct("source").alias("pool"), size)
    units = materialize(
        sized.groupBy(KEY, "pool", "size").agg(count("*").alias("rows"))
    )
    words = col("size") * col("rows")
    sources = units.groupBy("pool").agg(
        F.sum(words).alias("source_size"), count("*").alias("members")
    )
    sources = weights(materialize(sources.withColumn("source", col("pool.source"))))
    sources = compute_source_targets(sources, total_share, max_repeats)

    rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    # Of equal rows, the whole number that is due gets an extra copy and only the rest is drawn.
    due = col("rows") * (rate - floor(rate))
    rated = skew.salted_join(units, sources, "pool").withColumn(
        "chance", due - floor(due)
    )
    fractional = rated.filter("size > 0 AND chance > 0")
    winners = pivotal_sample(fractional, seed, fan_in).withColumn("won", lit(1))
    extras = when(col("size") > 0, floor(due)).otherwise(0) + coalesce("won", lit(0))
    return rated.join(winners, KEY, "left").withColumns(
        {"copies": floor(rate), "extras": extras}
    )


def plan_mix(docs: DataFrame, weights: WeightFn, **options: float) -> DataFrame:
    """How often the mix takes each row of ``doc_id``, ``source`` and ``text``.

    Returns ``doc_id``, ``source``, its ``size`` in words, ``source_size``, the source's ``target``
    and the row's ``copies``. The options are ``total_share`` (1) and ``max_repeats`` (2) of
    :func:`source_targets` and ``seed`` (0) and ``fan_in`` (256) of :func:`pivotal_winners`. Draws
    and ties depend only on the seed and the rows, so reruns agree under any partitioning.

    A null source is a source, a null text has size 0, a text without words is only rounded down
    and a very long one is counted whole. Repeated rows all count, and some of them may get one
    copy more than the others. Null ids are kept, no rows give none, and other columns are ignored.
    """
    units = _plan_units(docs, weights, **options)
    rows = units.withColumn("place", skew.explode_buckets(col("rows")))
    doc_id = col(KEY)["doc_id"].alias("doc_id")
    copies = _copies_for_duplicate().alias("copies")
    return rows.select(doc_id, "source", "size", "source_size", "target", copies)


def _copies_for_duplicate() -> Column:
    """The copies of a row, by its ``place``, from 0, among its equals."""
    return col("copies") + (col("place") < col("extras")).cast("long")


def mix_corpus(docs: DataFrame, weights: WeightFn, **options: float) -> DataFrame:
    """The mixed corpus: each row, with all its columns, as often as :func:`plan_mix` says."""
    units = _plan_units(docs, weights, **options)
    units = materialize(units.select(KEY, "rows", "copies", "extras"))
    least = units.withColumn("place", col("rows") - 1).withColumn(
        "copies", _copies_for_duplicate()
    )
    mixed = corpus.repeated(docs, least, _unit_key())
    uneven = units.filter("extras > 0 AND extras < rows")
    if uneven.isEmpty():
        return mixed

    equals = corpus.semi_join(docs, uneven, _unit_key()).select(
        _unit_key(), struct("*").alias("row")
    )
    # Rows that agree in every column may be numbered in any order.
    marks = {
        "content": xxhash64(to_json("row")),
        "arrival": monotonically_increasing_id(),
    }
    placed = add_row_numbers(
        materialize(equals.withColumns(marks)), [KEY], list(marks), "number"
    )
    extras = skew.salted_join(placed, uneven, KEY).filter("number <= extras")
    return mixed.union(extras.select("row.*"))
