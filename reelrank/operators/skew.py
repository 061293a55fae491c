"""Join and partitioning helpers that keep tasks balanced under key skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from reelrank import limits
from reelrank.sources.scratch import materialize

# Only the largest keys are salted, which bounds the size of the broadcast key list. A key beyond
# this limit holds under 1/100,000 of the rows and is still processed in full.
MAX_HOT_KEYS = 100_000

NUM_SALTS_COLUMN = "_parts"
_SALT_COLUMN = "_salt"
_EXACT_TYPES = ("bigint", "int", "string", "boolean", "date")


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size of the tables ``df`` reads from plan statistics, without a job."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def is_small(df: DataFrame) -> bool:
    """Return whether the input of ``df`` is too small for any key to overload a task."""
    return estimate_input_bytes(df) <= limits.SMALL_INPUT_BYTES.of(df)


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize an expensive DataFrame if it is large enough to be scanned for hot keys later."""
    return df if is_small(df) else materialize(df)


def _will_be_broadcast(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().optimizedPlan()
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return int(str(plan.stats().sizeInBytes())) <= threshold


def count_task_slots(df: DataFrame) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return df.sparkSession.sparkContext.defaultParallelism


def choose_shuffle_partitions(df: DataFrame) -> int:
    """Choose a shuffle partition count, capped at one per core for small inputs."""
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    min_or_max = min if is_small(df) else max
    return min_or_max(count_task_slots(df), shuffle_partitions)


def choose_partitions_by_size(df: DataFrame) -> int:
    """Choose a partition count that keeps the partition size bounded as the input grows."""
    return max(
        count_task_slots(df),
        -(-estimate_input_bytes(df) // limits.GROUPED_BYTES.of(df)),
    )


def spread(df: DataFrame, bytes_per_task: int = 2 * 2**20) -> DataFrame:
    """Repartition a moderately sized input across idle cores before expensive per-row work.

    Large inputs already have many splits and are returned unchanged.
    """
    input_bytes = estimate_input_bytes(df)
    num_slots = count_task_slots(df)
    num_partitions = min(input_bytes // bytes_per_task, num_slots)
    is_moderate_size = input_bytes <= num_slots * limits.SMALL_INPUT_BYTES.of(df)
    needs_repartition = is_moderate_size and num_partitions > max(
        1, len(df.inputFiles())
    )
    return df.repartition(num_partitions) if needs_repartition else df


def hash_bucket(num_buckets: Column | int, *columns: Column | str) -> Column:
    """Hash ``columns`` to a deterministic bucket from 0 to ``num_buckets - 1``."""
    return pmod(xxhash64(*columns), lit(num_buckets)).cast("int")


def explode_buckets(num_buckets: Column | int) -> Column:
    """Generate one row for each bucket from 0 to ``num_buckets - 1``."""
    return explode(sequence(lit(0), lit(num_buckets) - 1))


def select_keys_to_salt(salt_counts: DataFrame) -> DataFrame | None:
    """Return the largest keys that need more than one salt, or None if there are none."""
    top_keys = (
        salt_counts.filter(col(NUM_SALTS_COLUMN) > 1)
        .orderBy(desc(NUM_SALTS_COLUMN))
        .limit(MAX_HOT_KEYS)
        .toArrow()
    )
    return salt_counts.sparkSession.createDataFrame(top_keys) if len(top_keys) else None


def find_large_keys(
    df: DataFrame, keys: Sequence[str], rows_per_salt: int
) -> DataFrame | None:
    """Return the keys with more than ``rows_per_salt`` rows and their salt counts, or None."""
    num_salts = ceil(count("*") / rows_per_salt).cast("int")
    return select_keys_to_salt(df.groupBy(*keys).agg(num_salts.alias(NUM_SALTS_COLUMN)))


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the keys with too many rows for one task, in the format of :func:`find_large_keys`."""
    return (
        None if is_small(df) else find_large_keys(df, keys, limits.ROWS_PER_KEY.of(df))
    )


def with_salt_counts(df: DataFrame, hot_keys: DataFrame | None) -> DataFrame:
    """Add the number of salts for each row's key, which is 1 for keys not in ``hot_keys``."""
    if hot_keys is None:
        return df.withColumn(NUM_SALTS_COLUMN, lit(1))
    # Struct equality is null-safe on its fields, so a hot null key is salted like any other.
    join_key = struct(
        *(column for column in hot_keys.columns if column != NUM_SALTS_COLUMN)
    ).alias("_key")
    joined = df.select("*", join_key).join(
        broadcast(hot_keys.select(join_key, NUM_SALTS_COLUMN)), "_key", "left"
    )
    return joined.drop("_key").fillna({NUM_SALTS_COLUMN: 1})


def _add_salt(
    left: DataFrame, right: DataFrame, hot_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Salt the left rows of each hot key and replicate its right rows once per salt."""
    num_salts = least(NUM_SALTS_COLUMN, lit(4 * choose_shuffle_partitions(left)))
    # The partition id separates identical rows. Floats and arrays are excluded from the hash, since
    # they can depend on row order and a retried task must produce the same salts.
    hash_cols = [name for name, dtype in left.dtypes if dtype in _EXACT_TYPES]
    salt = hash_bucket(num_salts, spark_partition_id(), *hash_cols)
    return (
        with_salt_counts(left, hot_keys)
        .withColumn(_SALT_COLUMN, salt)
        .drop(NUM_SALTS_COLUMN),
        with_salt_counts(right, hot_keys)
        .withColumn(_SALT_COLUMN, explode_buckets(num_salts))
        .drop(NUM_SALTS_COLUMN),
    )


def salted_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join two DataFrames, salting the hot keys of ``left`` unless ``right`` will be broadcast.

    A large ``left`` is read twice, first to count its keys, so materialize it if it is expensive.
    """
    keys = [on] if isinstance(on, str) else list(on)
    hot_keys = (
        None
        if is_small(left) or _will_be_broadcast(right)
        else find_hot_keys(left, keys)
    )
    return join_with_hot_keys(left, right, keys, hot_keys, how)


def join_with_hot_keys(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    hot_keys: DataFrame | None,
    how: str = "inner",
) -> DataFrame:
    """Run :func:`salted_join` with the result of :func:`find_hot_keys`, reading ``left`` once."""
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would return the copied rows of the right side")
    if hot_keys is None:
        return left.join(right, keys, how)
    left, right = _add_salt(left, right, hot_keys)
    return left.join(right, [*keys, _SALT_COLUMN], how).drop(_SALT_COLUMN)


def fan_out_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    hot_keys: DataFrame | None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Run an inner join whose output is much larger than its inputs, salting ``hot_keys``.

    Both sides are repartitioned explicitly, since Spark would size the tasks by the small inputs.
    """
    keys, num_partitions = [key], num_partitions or choose_shuffle_partitions(left)
    if hot_keys is not None:
        keys, (left, right) = [key, _SALT_COLUMN], _add_salt(left, right, hot_keys)
    left, right = (side.repartition(num_partitions, *keys) for side in (left, right))
    return left.join(right.hint("merge"), keys).drop(_SALT_COLUMN)


def size_partitioned_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Run an inner :func:`salted_join` whose per-task sort size stays bounded as ``left`` grows."""
    if _will_be_broadcast(right):
        return left.join(right, key)
    return fan_out_join(
        left, right, key, find_hot_keys(left, [key]), choose_partitions_by_size(left)
    )


def prefilter_by_keys(table: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Prune a large ``table`` to the keys in a broadcastable ``keys_df`` ahead of a join.

    The semi join runs in the scan stage, so only the matching rows are aggregated or shuffled.
    """
    keys = keys_df.select(key)
    should_prefilter = not is_small(table) and _will_be_broadcast(keys)
    return table.join(keys, key, "left_semi") if should_prefilter else table
