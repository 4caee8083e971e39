"""Exact ranks, running totals and medians for tables too large for a single task.

A window over a whole table, or over a skewed group with a third of its rows, runs in one task, as
does Spark's built-in exact `median`. These operators use range partitioning instead.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, when
from pyspark.sql.types import LongType, StructField, StructType

from cartscore.functions.columns import named
from cartscore.operators.skew import prepare_join_lookup, compute_sketches
from cartscore.sources.folders import checkpointed

# Merges adjacent rows of a batch, preserving row order and the total of each summed column.
type Condenser = Callable[[pa.RecordBatch], pa.RecordBatch]

# The lower 33 bits of a monotonically increasing id hold the row index within its partition.
_ROW_NUMBER_IN_PARTITION = f"(monotonically_increasing_id() & {2**33 - 1}) + 1"


def range_partition(rows: DataFrame, *sort_cols: Column | str) -> DataFrame:
    """Range-partition rows into partitions of similar size and sort within each.

    The sort key must not be heavily skewed, since equal keys go to the same partition. Spark samples
    the input to find the range boundaries, so cache inputs that are expensive to compute.
    """
    return rows.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)


def with_running_totals(
    sorted_df: DataFrame,
    sum_cols: Sequence[str] = (),
    by: Sequence[str] = (),
    max_broadcast_rows: int = 200_000,
    condense: Condenser | None = None,
) -> DataFrame:
    """Add running row counts and running sums of integer columns to the output of `range_partition`.

    `running_rows` and `running_<col>` include the current row and reset for each `by` group; the
    sort key must start with the `by` columns. `all_rows` and `all_<col>` hold the totals for the
    whole group.

    Each partition is summed locally, then offset by the preceding ones. There is one offset per
    partition and group; up to `max_broadcast_rows` are broadcast. `condense` is applied first.
    """
    df = (
        _with_partition_running_sums(sorted_df, sum_cols, condense)
        if sum_cols or condense
        else sorted_df
    )
    # A struct join key makes the join null-safe for group values.
    local_cols = named(
        stretch=f"struct({', '.join(['spark_partition_id() AS range_no', *by])})",
        running_rows=_ROW_NUMBER_IN_PARTITION,
    )
    # Each evaluation would resample the range boundaries; checkpoint so both join sides agree.
    local_totals = checkpointed(df.select("*", *local_cols))

    increments = {"rows": "1", **{name: name for name in sum_cols}}
    partition_totals = local_totals.groupBy("stretch").agg(
        *named(
            **{
                f"size_{name}": f"sum({increment})"
                for name, increment in increments.items()
            }
        ),
        *named(**{f"end_{name}": f"max(running_{name})" for name in increments}),
    )
    partition_by = (
        f"PARTITION BY {', '.join(f'stretch.{name}' for name in by)}" if by else ""
    )
    offsets = partition_totals.selectExpr(
        "stretch",
        *(
            f"sum(size_{n}) OVER ({partition_by} ORDER BY stretch) - end_{n} AS shift_{n}"
            for n in increments
        ),
        *(f"sum(size_{n}) OVER ({partition_by}) AS all_{n}" for n in increments),
    )
    return local_totals.join(
        prepare_join_lookup(offsets, "stretch", max_broadcast_rows), "stretch"
    ).selectExpr(
        *sorted_df.columns,
        *(f"running_{name} + shift_{name} AS running_{name}" for name in increments),
        *(f"all_{name}" for name in increments),
    )


def _with_partition_running_sums(
    rows: DataFrame, sum_cols: Sequence[str], condense: Condenser | None
) -> DataFrame:
    """Add running sums in each partition's existing order, avoiding a window's extra shuffle.

    All columns are summed in one pass, as each Python operator in a stage needs a worker per task.
    """
    output_cols = {name: f"running_{name}" for name in sum_cols}

    def add_running_sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offsets = dict.fromkeys(output_cols, 0)
        for batch in map(condense, batches) if condense else batches:
            for name, output_col in output_cols.items():
                counts = batch[name].to_numpy()
                totals = offsets[name] + np.cumsum(counts, dtype=np.int64)
                batch = batch.append_column(output_col, pa.array(totals))
                offsets[name] += int(counts.sum())
            yield batch

    new_fields = (
        StructField(output_col, LongType()) for output_col in output_cols.values()
    )
    return rows.mapInArrow(add_running_sums, StructType([*rows.schema, *new_fields]))


def group_medians(rows: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    """Compute the exact `median` of a column for each group that has a non-null value."""
    counts = rows.filter(f"{column} IS NOT NULL").groupBy(*by, column).count()
    ranked = with_running_totals(range_partition(counts, *by, column), ["count"], by)
    spans_midpoint = (
        "2 * running_count >= all_count AND 2 * (running_count - count) <= all_count"
    )
    return ranked.filter(spans_midpoint).groupBy(*by).agg(avg(column).alias("median"))


def exact_median(
    rows: DataFrame, column: str, accuracy: int = 10_000, most_values: int = 50_000
) -> float | None:
    """Compute the exact median of a column's non-null values in two scans, without a full sort.

    A quantile sketch bounds the median. The second scan counts each value within the bounds and
    maps the rest to +/- infinity, which preserves the median. Up to `most_values` distinct values
    are collected to the driver; larger sets are ranked on the cluster.
    """
    values = rows.selectExpr(f"double({column}) AS value").filter("value IS NOT NULL")
    margin = 2 / accuracy
    sketch = (
        f"percentile_approx(value, array({0.5 - margin}D, {0.5 + margin}D), {accuracy})"
    )
    count, bounds = compute_sketches(values, "count(*)", sketch)
    if count == 0:
        return None
    # Half of the margin covers the sketch's error; the other half must span both middle rows.
    if count * margin / 2 >= 2:
        low, high = bounds
        value = col("value")
        narrowed = (
            when(value < low, -math.inf).when(value > high, math.inf).otherwise(value)
        )
        median = _median_of_counts(
            values.select(narrowed.alias("value")), count, most_values
        )
        if math.isfinite(median):
            return median
    return _median_of_counts(values, count, most_values)


def _median_of_counts(values: DataFrame, count: int, most_values: int) -> float:
    counts = values.groupBy("value").count().orderBy("value").take(most_values + 1)
    if len(counts) > most_values:
        return group_medians(values, "value", by=()).first()["median"]
    return (
        _value_at_rank(counts, (count + 1) // 2)
        + _value_at_rank(counts, count // 2 + 1)
    ) / 2


def _value_at_rank(counts: Sequence[tuple[float, int]], rank: int) -> float:
    for value, count in counts:
        rank -= count
        if rank <= 0:
            return value
    raise ValueError("The rows changed while their median was being computed.")
