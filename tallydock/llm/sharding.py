"""Range sharding with sampled splitters, using only DataFrame operations.

Records are ordered by a key. Size-weighted sampling gives quantile boundaries, or *splitters*, that partition the key
space into many ranges per shard. Exact range sizes are then computed and the ranges are assigned to shards in order.
A range is *oversized* if it is too large for a task or extends too far into an adjacent shard. Oversized ranges are
resampled and split until none remain. Only splitters and range totals are collected to the driver, and their number
depends on the shard count and the session's shuffle partitions, not on the data volume.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, LongType
from pyspark.sql.window import Window

from tallydock.llm.execution import save, get_shuffle_partitions

_RANGES_PER_SHARD = 16
_RANGES_PER_TASK = 4
_SAMPLES_PER_RANGE = 64
_MIN_PARTS = 16
# A range's sample is sorted in a single task, so a range that needs more parts than this is split over several passes.
_MAX_PARTS = 1024
_TIE_LIMIT = 1 << 62
_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class _Range:
    """Statistics for the records between two splitters. ``before`` is the total size of all preceding ranges."""

    number: int
    rows: int
    size: int
    before: int
    has_one_key: bool
    is_divisible: bool

    def shard(self, n_shards: int, total_size: int) -> int:
        """Return the shard that contains the range's midpoint."""
        return (2 * self.before + self.size) * n_shards // (2 * total_size)

    def overhang(self, n_shards: int, total_size: int) -> float:
        """Return how far the range extends past its shard's ideal bounds, as a fraction of the mean shard size."""
        start = self.before / total_size
        end = (self.before + self.size) / total_size
        shard = self.shard(n_shards, total_size)
        return max(shard - start * n_shards, end * n_shards - shard - 1)


def assign_shards(
    df: DataFrame,
    n_shards: int,
    key: Column,
    size: Column,
    row_id: Column,
    tolerance: float = 0.01,
    key_tolerance: float = 0.04,
) -> DataFrame:
    """Range-partition rows by ``key``, adding a zero-based ``shard`` and a contiguous zero-based ``slot`` within it.

    Each shard's total ``size`` is within ``tolerance`` of the mean, or within one record if records are larger than
    that margin. Rows with equal keys are adjacent, ordered by a hash of ``row_id``, and are split across shards only
    if a shard would otherwise deviate by more than ``key_tolerance``. Assignments are deterministic for the same
    input and session settings.

    Null keys sort first, and a size that is null or below 1 counts as 1. Rows with the same key and id get distinct
    slots in the same shard. Empty input produces no rows. All columns are preserved, but existing ``shard`` and
    ``slot`` columns are overwritten.
    """
    if n_shards < 1 or tolerance <= 0:
        raise ValueError("There must be at least one shard and a positive tolerance")
    columns = [
        df["`" + name.replace("`", "``") + "`"]
        for name in df.drop("shard", "slot").columns
    ]
    position = F.struct(
        key.alias("key"), F.shiftrightunsigned(F.xxhash64(row_id), 2).alias("tie")
    )
    size = F.greatest(size.cast("long"), F.lit(1))
    records_df = df.select(
        F.struct(*columns).alias("row"), position.alias("position"), size.alias("size")
    )
    positions_df = records_df.groupBy("position").agg(
        F.sum("size").alias("size"), F.count("*").alias("rows")
    )
    splitters, ranges = _compute_range_bounds(
        save(positions_df, "positions"), n_shards, tolerance, key_tolerance
    )

    total_size = sum(key_range.size for key_range in ranges)
    rows_per_shard = Counter()
    shard_ids = [0] * (len(splitters) + 1)
    first_slots = [0] * (len(splitters) + 1)
    for key_range in ranges:
        shard = key_range.shard(n_shards, total_size)
        shard_ids[key_range.number], first_slots[key_range.number] = (
            shard,
            rows_per_shard[shard],
        )
        rows_per_shard[shard] += key_range.rows
    local_rank = (
        F.row_number().over(Window.partitionBy("range").orderBy("position")) - 1
    )
    return _with_range(records_df, splitters).select(
        "row.*",
        _lookup_by_range(shard_ids).cast("int").alias("shard"),
        (_lookup_by_range(first_slots) + local_rank).alias("slot"),
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> DataFrame:
    """Write Parquet partitioned by shard to the new directory ``output_dir``, and read it back.

    Ranges are written by the tasks that ranked them, so a shard of any size is written in parallel without a shuffle.
    """
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir, compression="zstd"
    )
    return sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(output_dir)


def _compute_range_bounds(
    positions_df: DataFrame, n_shards: int, tolerance: float, key_tolerance: float
) -> tuple[list[str], list[_Range]]:
    """Split ranges until none is both oversized and divisible. Return the JSON splitters and ranges in key order."""
    target_ranges = max(
        _RANGES_PER_SHARD * n_shards,
        _RANGES_PER_TASK * get_shuffle_partitions(positions_df.sparkSession),
    )

    def is_oversized(key_range: _Range, total_size: int) -> bool:
        max_skew = key_tolerance if key_range.has_one_key else tolerance
        return (
            key_range.size * target_ranges > 2 * total_size
            or key_range.overhang(n_shards, total_size) > max_skew / 2
        )

    splitters: list[str] = []
    for attempt in count():
        ranged_df = _with_range(positions_df, splitters)
        ranges = _compute_range_sizes(ranged_df)
        total_size = sum(key_range.size for key_range in ranges)
        oversized = {
            key_range: min(
                max(_MIN_PARTS, key_range.size * target_ranges // total_size),
                _MAX_PARTS,
            )
            for key_range in ranges
            if key_range.is_divisible and is_oversized(key_range, total_size)
        }
        if not oversized:
            return splitters, ranges
        splitters_by_range = [[], *([splitter] for splitter in splitters)]
        for range_id, splitter in _sample_splitters(ranged_df, oversized, attempt):
            splitters_by_range[range_id].append(splitter)
        splitters = list(
            dict.fromkeys(
                splitter for group in splitters_by_range for splitter in group
            )
        )


def _compute_range_sizes(ranged_df: DataFrame) -> list[_Range]:
    first, last = F.min("position"), F.max("position")
    same_key = first["key"].eqNullSafe(last["key"])
    totals_df = ranged_df.groupBy("range").agg(
        F.sum("rows"), F.sum("size"), same_key, first < last
    )
    ranges, cumulative_size = [], 0
    for range_id, n_rows, size, has_one_key, is_divisible in sorted(
        totals_df.collect()
    ):
        ranges.append(
            _Range(range_id, n_rows, size, cumulative_size, has_one_key, is_divisible)
        )
        cumulative_size += size
    return ranges


def _sample_splitters(
    ranged_df: DataFrame, parts_by_range: dict[_Range, int], seed: int
) -> list[tuple[int, str]]:
    """Return (range id, splitter) pairs, in key order, that split each range into parts of roughly equal size.

    Splitters fall between keys, and a hot key that fills a whole part is isolated with a splitter on each side. Only
    single-key ranges are split between rows of the same key.
    """
    sizes, part_counts, single_key_flags = (
        [0] * (max(key_range.number for key_range in parts_by_range) + 1)
        for _ in range(3)
    )
    for key_range, part_count in parts_by_range.items():
        (
            sizes[key_range.number],
            part_counts[key_range.number],
            single_key_flags[key_range.number],
        ) = (key_range.size, part_count, int(key_range.has_one_key))
    n_parts = _lookup_by_range(part_counts)
    split_by_row = _lookup_by_range(single_key_flags) == 1
    sample_interval = F.ceil(
        F.try_divide(_lookup_by_range(sizes), n_parts * _SAMPLES_PER_RANGE)
    )
    sampled_df = ranged_df.filter(
        F.pmod(F.xxhash64("position", F.lit(seed)), sample_interval) < F.col("size")
    )

    def make_bound(row_tie: Column, key_tie: int) -> Column:
        return F.struct(
            "position.key",
            F.when(split_by_row, row_tie).otherwise(key_tie).alias("tie"),
        )

    tie = F.col("position.tie")
    candidates = sampled_df.groupBy(
        "range",
        make_bound(tie, 0).alias("low"),
        make_bound(tie + 1, _TIE_LIMIT).alias("high"),
    )
    candidates = candidates.agg(
        F.sum(F.greatest("size", sample_interval)).alias("weight")
    )
    range_window = Window.partitionBy("range")
    part_weight = F.sum("weight").over(range_window) / n_parts
    cum_weight = F.sum("weight").over(range_window.orderBy("low"))
    crosses_quantile = F.floor(cum_weight / part_weight) > F.floor(
        (cum_weight - F.col("weight")) / part_weight
    )
    is_hot_key = F.col("weight") >= part_weight
    bounds = F.array(
        F.when(crosses_quantile | is_hot_key, F.col("low")),
        F.when(is_hot_key, F.col("high")),
    )
    selected = candidates.select(
        "range", F.array_compact(bounds).alias("fences")
    ).groupBy("range")
    selected = selected.agg(
        F.array_sort(F.flatten(F.collect_list("fences"))).alias("fences")
    )
    selected = selected.select(
        "range",
        F.transform(
            "fences", lambda splitter: F.to_json(splitter, _LOSSLESS_JSON_OPTIONS)
        ),
    )
    return [
        (range_id, splitter)
        for range_id, splitters in sorted(selected.collect())
        for splitter in splitters
    ]


def _with_range(df: DataFrame, splitters: Sequence[str]) -> DataFrame:
    """Add a ``range`` column: the number of splitters at or below each record's position, found by binary search."""
    bounds = _literal_array(splitters, df.schema["position"].dataType)
    steps = [1 << bit for bit in range(len(splitters).bit_length(), -1, -1)]

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.try_element_at(bounds, index + step) <= F.col("position"), index + step
        ).otherwise(index)

    return df.withColumn("range", F.aggregate(F.lit(steps), F.lit(0), advance))


def _lookup_by_range(values: Sequence[int]) -> Column:
    return F.get(_literal_array([str(value) for value in values], LongType()), "range")


def _literal_array(elements: Sequence[str], element_type: DataType) -> Column:
    """Build an array literal from JSON values. Spark constant-folds it, and it takes one call regardless of length."""
    return F.from_json(
        F.lit(f"[{','.join(elements)}]"),
        ArrayType(element_type),
        _LOSSLESS_JSON_OPTIONS,
    )
