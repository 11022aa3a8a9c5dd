"""Data skew handling: detect and salt hot keys, such as a shared counter-sales account or null.

Hot keys are detected from a sample. Sampling affects only how rows are partitioned, never the result.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    grouping,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from cupel.scratch import materialize_bucketed
from cupel.session import get_shuffle_partitions
from cupel.sizes import (
    fits_broadcast,
    fits_hash_join,
    fits_single_task,
    estimate_sort_tasks,
    estimate_source_bytes,
)

_SAMPLE_BYTES = 2 * 1024 * 1024
_MIN_SAMPLE_FRACTION = 0.001
_MIN_SAMPLED_ROWS = 2
COPIES_PER_TASK = 100_000
_SALT = "_salt"
SUBPARTITION = "_lane"
# Every task writes one file per bucket, so more buckets than this produce too many small files.
_MAX_BUCKETS = 256


def find_hot_keys(df: DataFrame, key: Column | str) -> list:
    """Return the key values, including null, that would each fill at least half a shuffle partition.

    This gives at most two hot keys per shuffle partition. Input that fits in a single task has none.
    """
    return find_hot_keys_per_column(df, [key])[0]


def find_hot_keys_per_column(df: DataFrame, keys: Sequence[Column | str]) -> list[list]:
    """Return the hot keys (see ``find_hot_keys``) of each key column, using a single scan."""
    if not keys or fits_single_task(df):
        return [[] for _ in keys]
    max_hot_keys = 2 * get_shuffle_partitions(df.sparkSession)
    names = [f"key_{i}" for i in range(len(keys))]
    fraction = min(
        1.0,
        max(_MIN_SAMPLE_FRACTION, _SAMPLE_BYTES / max(estimate_source_bytes(df), 1)),
    )
    sample = df.select(*keys).toDF(*names).sample(fraction, seed=0)
    grouping_col = coalesce(*(when(grouping(name) == 0, name) for name in names)).alias(
        "counted"
    )
    counts = sample.groupingSets([[], *zip(names)], *names).agg(
        count("*").alias("rows"), grouping_col
    )
    top_groups = counts.orderBy(col("counted").isNotNull(), desc("rows")).take(
        len(keys) * max_hot_keys + 1
    )
    hot_groups = [
        group
        for group in top_groups[1:]
        if group.rows >= max(top_groups[0].rows / max_hot_keys, _MIN_SAMPLED_ROWS)
    ]
    return [
        [group[name] for group in hot_groups if group.counted == name] for name in names
    ]


def isin_null_safe(key: Column, values: Sequence) -> Column:
    """Test whether ``key`` is in ``values`` using null-safe equality."""
    in_values = key.isin([value for value in values if value is not None])
    return key.isNull() | in_values if None in values else key.isNotNull() & in_values


def skewed_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    condition: Column | None = None,
    left_hot: Sequence | None = None,
    right_hot: Sequence = (),
    bucketed: bool = False,
) -> DataFrame:
    """Equi-join on columns of the same name, salting hot keys so that no task receives all the rows of one.

    A hot key's rows are salted across many tasks, and the other side's rows for that key are replicated to each.
    Unlike AQE skew join handling, this also works next to an aggregation on the join key and for the right side
    of a left join. Salting is skipped if Spark will broadcast the right side.

    Args:
        on: The join columns. Hot keys are values of the first.
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        condition: An additional join predicate. Each column it references must exist on only one side.
        left_hot: Hot keys of the left side. Detected by default, which costs a scan of that side.
        right_hot: Hot keys of the right side, for ``inner`` and ``left``. Each must occur in that side.
        bucketed: Write a large left side to bucketed Parquet, which takes far less disk than shuffling it. The
            write is eager, so it pays off only if all its rows and columns will be used.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(right):
        return _join(left, right, keys, how, condition)
    if fits_hash_join(right):
        # A shuffle hash join avoids sorting the left side, which is about half the cost of a sort-merge join.
        right = right.hint("shuffle_hash")
    if left_hot is None:
        left_hot = find_hot_keys(left, keys[0])
    right_hot = [
        value for value in right_hot if value is not None and value not in left_hot
    ]
    if not left_hot and not right_hot:
        return _join(
            _bucket_left_side(left, right, keys) if bucketed else left,
            right,
            keys,
            how,
            condition,
        )
    if (
        right_hot
        and how != "inner"
        and (how != "left" or condition is not None or len(keys) > 1)
    ):
        raise ValueError(
            "the right side can be split only in an inner join or a left join on one column"
        )

    key = col(keys[0])
    left = _add_salt(left, key, dealt=left_hot, copied=right_hot)
    right = _add_salt(
        right.filter(key.isNotNull()), key, dealt=right_hot, copied=left_hot
    )
    if bucketed:
        left = _bucket_left_side(left, right, [*keys, _SALT])
    joined = _join(
        left, right.withColumn("_matched", lit(True)), [*keys, _SALT], how, condition
    )
    if right_hot:
        # A replicated left row may match for only some salts. Drop the other replicas: they are not unmatched rows.
        joined = joined.filter(
            col("_matched").isNotNull() | ~isin_null_safe(key, right_hot)
        )
    return joined.drop(_SALT, "_matched")


def prepare_reusable_join(
    left: DataFrame, on: str, left_hot: Sequence
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that runs an inner ``skewed_join`` with ``left``, bucketing it at most once across calls."""
    key, bucketed_left = col(on), None

    def join(right: DataFrame) -> DataFrame:
        nonlocal bucketed_left
        if fits_broadcast(right):
            return left.join(right, on)
        if bucketed_left is None:
            bucketed_left = _bucket_left_side(
                _add_salt(left, key, dealt=left_hot, copied=()), right, [on, _SALT]
            )
        salted = _add_salt(right, key, dealt=(), copied=left_hot)
        return bucketed_left.join(
            salted.hint("shuffle_hash") if fits_hash_join(right) else salted,
            [on, _SALT],
        ).drop(_SALT)

    return join


def repartition_with_salt(
    df: DataFrame, key: str, hot_keys: Sequence, salt_by: str, tasks: int
) -> DataFrame:
    """Repartition once for any number of aggregations and windows that include the key and ``SUBPARTITION``.

    A regular key has one subpartition. A hot key has many, and its rows with the same ``salt_by`` value share one.

    Args:
        tasks: The minimum number of partitions.
    """
    tasks = max(tasks, df.sparkSession.sparkContext.defaultParallelism)
    if not hot_keys:
        # With a constant among the partitioning columns, Spark would not reuse this shuffle for the aggregations.
        return df.repartition(tasks, key).withColumn(SUBPARTITION, lit(0))
    salt = when(
        isin_null_safe(col(key), hot_keys), pmod(xxhash64(salt_by), lit(8 * tasks))
    ).otherwise(0)
    return df.withColumn(SUBPARTITION, salt).repartition(tasks, key, SUBPARTITION)


def _bucket_left_side(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Bucket the left side so that one task can sort each bucket, or return it unchanged if a shuffle is better."""
    num_buckets = max(
        estimate_sort_tasks(left) + estimate_sort_tasks(right),
        left.sparkSession.sparkContext.defaultParallelism,
    )
    return (
        materialize_bucketed(left, keys, num_buckets)
        if estimate_sort_tasks(left) > 1 and num_buckets <= _MAX_BUCKETS
        else left
    )


def _add_salt(
    df: DataFrame, key: Column, dealt: Sequence, copied: Sequence
) -> DataFrame:
    num_salts = get_shuffle_partitions(df.sparkSession)
    # Salt by input partition id: it spreads exact duplicates and, unlike a random salt, is stable across retries.
    salted = df.withColumn(
        _SALT,
        when(isin_null_safe(key, dealt), spark_partition_id() % num_salts).otherwise(0),
    )
    if not copied:
        return salted
    salts = when(
        isin_null_safe(key, copied), sequence(lit(0), lit(num_salts - 1))
    ).otherwise(array(_SALT))
    return salted.withColumn(_SALT, explode(salts))


def _join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    how: str,
    condition: Column | None,
) -> DataFrame:
    if condition is None:
        return left.join(right, keys, how)
    right_aliases = {key: f"_right_{key}" for key in keys}
    for key, right_key in right_aliases.items():
        condition = (col(key) == col(right_key)) & condition
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def replicate_rows(df: DataFrame, count_col: str, in_place: bool = False) -> DataFrame:
    """Replicate each row ``count_col`` times, replacing that column with the 1-based copy number.

    Rows with very large counts are exploded in batches. The batches are repartitioned across tasks, unless
    ``in_place`` is set to skip that shuffle.
    """
    batch_starts = sequence(lit(1), col(count_col), lit(COPIES_PER_TASK))
    batches = df.withColumn("_first", explode(when(col(count_col) > 0, batch_starts)))
    if not in_place and not fits_single_task(df):
        batches = batches.repartition(
            get_shuffle_partitions(df.sparkSession), *batches.columns
        )
    batch_end = least(col(count_col), col("_first") + (COPIES_PER_TASK - 1))
    return batches.withColumn(count_col, explode(sequence("_first", batch_end))).drop(
        "_first"
    )
