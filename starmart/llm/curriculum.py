"""Curriculum data mixing with source weights that vary during training, using only DataFrame functions.

Each source has a piecewise-linear schedule of weights at evenly spaced points from the first step to the last. The
integral of the full schedule determines the source's share of tokens, and the integral up to a given time is its
cumulative token demand. A source's documents are shuffled and repeated each epoch, and each is scheduled for the time
when demand reaches its midpoint. Sorting all documents by that time gives the training order.

Sources are never collected to the driver, and running totals are bucketed so that no task holds an entire large source.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_count,
    shiftright,
    when,
    xxhash64,
)
from pyspark.sql.window import WindowSpec

from starmart.llm.rows import pack_columns, unpack_columns
from starmart.operators.ranking import number_rows
from starmart.runtime.scratch import scratch_scope, spilled

_ROWS_PER_BUCKET, _LEAST_BUCKETS = 20_000, 256


@dataclass(frozen=True)
class MixPlan:
    """A mixing plan with per-document and per-copy views. Added columns overwrite input columns of the same name."""

    _planned: DataFrame
    _total_rates: tuple[float, ...]

    def documents(self) -> DataFrame:
        """Return each row with its ``size``, its source's ``source_size`` and ``target``, and the tokens ``taken``.

        Each row is sampled an integer number of times (``copies``), first at ``first_position`` in the training order.
        Rows are range-partitioned and sorted by ``first_position``, with unsampled rows last.
        """
        positioned_df = _with_position(
            self._planned, least("middle", "target"), self._total_rates
        )
        docs = positioned_df.selectExpr(
            "*",
            "copies * size AS taken",
            "if(copies > 0, position, NULL) AS first_position",
        )
        sorted_df = docs.orderBy(asc_nulls_last("first_position"), "source", "draw")
        return unpack_columns(
            sorted_df,
            "size",
            "source_size",
            "target",
            "taken",
            "copies",
            "first_position",
        )

    def training_order(self, numbered: bool = True) -> DataFrame:
        """Return one row per copy, range-partitioned and sorted by the token count scheduled before its midpoint.

        If ``numbered`` is true, append the copy's ``epoch``, then that count as ``position``.
        """
        copies = self._planned.filter("copies > 0").withColumn(
            "epoch", expr("explode(sequence(0L, copies - 1))")
        )
        df = _with_position(
            copies, expr("epoch * source_size + middle"), self._total_rates
        )
        return unpack_columns(
            df.orderBy("position", "source", "draw"),
            *(("epoch", "position") if numbered else ()),
        )


def word_count(text: str | Column) -> Column:
    """Count the words delimited by ASCII whitespace. Return 0 for null input."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast("long")


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]], source_col: str = "source"
) -> DataFrame:
    """Assign schedules round-robin to the sources, sorted by code point with nulls last."""
    sources = number_rows(
        docs.select(col(source_col).alias("source")).distinct(),
        "place",
        ["source"],
        start=0,
    )
    schedule_array = array(
        *(lit([float(weight) for weight in schedule]) for schedule in schedules)
    )
    return sources.select(
        "source",
        schedule_array[(col("place") % len(schedules)).cast("int")].alias("weights"),
    )


def plan_mix(
    docs: DataFrame,
    schedules: DataFrame,
    size: Column,
    total_epochs: float = 1.0,
    max_epochs: int = 2,
    key_col: str = "doc_id",
    source_col: str = "source",
    seed: int = 0,
) -> MixPlan:
    """Plan a mix from ``schedules`` (source, weights) with a token budget of ``total_epochs`` times the total ``size``.

    Each source is capped at ``max_epochs`` times its size, and any shortfall is redistributed to the others by weight.
    Documents are never split, so each source ends within half a document of its target. The plan depends only on keys,
    sizes and ``seed``. Null is a regular source. Duplicate rows and rows with null keys count as separate documents.
    Rows with a null or non-positive size and sources with no schedule are never sampled. Input order only affects rows
    duplicated tens of thousands of times, which are salted by input position to avoid skewing a single task.
    """
    num_buckets = max(docs.count() // _ROWS_PER_BUCKET, _LEAST_BUCKETS)
    size = greatest(size.cast("long"), lit(0))
    df = pack_columns(docs, source=_source_key(source_col), size=size, key=col(key_col))
    df = df.withColumn("draw", xxhash64(lit(seed), "key", "size"))
    bucket = shiftright("draw", 64 - (num_buckets - 1).bit_length())
    df = df.withColumn("bucket", bucket)

    with scratch_scope(docs.sparkSession) as scope:
        bucket_sizes = _bucket_sizes(df)
        oversized_buckets = bucket_sizes.filter(col("members") > 2 * _ROWS_PER_BUCKET)
        if not oversized_buckets.isEmpty():
            df = scope.keep(
                _redraw_oversized_buckets(df, oversized_buckets).withColumn(
                    "bucket", bucket
                )
            )
            bucket_sizes = _bucket_sizes(df)
        source_sizes = bucket_sizes.groupBy("source").agg(
            F.sum("size").alias("source_size")
        )
        sources = spilled(
            source_sizes.join(_integrate_schedules(schedules), "source", "left")
        )
        sources = _with_targets(sources, total_epochs, max_epochs)
        rate_sums = (
            sources.select(posexplode("rates"))
            .groupBy("pos")
            .agg(F.sum(col("col").cast("decimal(38,9)")))
        )
        total_rates = tuple(float(rate) for _, rate in sorted(rate_sums.collect())) or (
            0.0,
            0.0,
        )
        bucket_offset = _cumulative_size_before(
            Window.partitionBy("source").orderBy("bucket")
        ).alias("earlier_buckets")
        offsets = scope.keep(
            bucket_sizes.select("source", "bucket", bucket_offset).join(
                sources, "source"
            )
        )

    offset_in_bucket = _cumulative_size_before(
        Window.partitionBy("source", "bucket").orderBy("draw")
    )
    plan_df = df.withColumn("in_bucket", offset_in_bucket).join(
        offsets, ["source", "bucket"]
    )
    plan_df = plan_df.withColumn(
        "middle", expr("earlier_buckets + in_bucket + size / 2")
    )
    num_copies = expr(
        "if(size > 0 AND middle < target, ceil((target - middle) / source_size), 0)"
    )
    return MixPlan(plan_df.withColumn("copies", num_copies), total_rates)


def _source_key(source_col: str) -> Column:
    """Build a non-null join key for the source, so that windows and joins share the same partitioning."""
    return coalesce(concat(lit("="), col(source_col).cast("string")), lit(""))


def _bucket_sizes(df: DataFrame) -> DataFrame:
    return spilled(
        df.groupBy("source", "bucket").agg(
            F.sum("size").alias("size"), count("*").alias("members")
        )
    )


def _redraw_oversized_buckets(df: DataFrame, oversized_buckets: DataFrame) -> DataFrame:
    """Salt ``draw`` per row in oversized buckets. The result is nondeterministic, so materialise it before reuse."""
    indexed_df = df.withColumn("serial", monotonically_increasing_id())
    joined_df = indexed_df.join(
        oversized_buckets.drop("size"), ["source", "bucket"], "left"
    )
    return joined_df.withColumn(
        "draw", expr("if(members IS NULL, draw, xxhash64(draw, serial))")
    ).select(df.columns)


def _cumulative_size_before(window: WindowSpec) -> Column:
    return F.sum("size").over(window.rowsBetween(Window.unboundedPreceding, 0)) - col(
        "size"
    )


def _integral_sql(values: str, num_segments: str) -> str:
    """Build SQL that integrates an array over its first ``num_segments`` unit intervals using the trapezoidal rule."""
    doubled_sum = f"aggregate(slice({values}, 1, {num_segments} + 1), 0D, (total, value) -> total + 2 * value)"
    return f"({doubled_sum} - {values}[0] - {values}[{num_segments}]) / 2"


def _integrate_schedules(schedules: DataFrame) -> DataFrame:
    """Validate each source's ``weights`` and add their integral as ``area``. A single weight is a constant schedule."""
    weights = expr("if(size(weights) = 1, concat(weights, weights), weights)").cast(
        "array<double>"
    )
    weights_df = spilled(
        schedules.select(
            _source_key("source").alias("source"), weights.alias("weights")
        ).distinct()
    )
    validation_df = weights_df.selectExpr(
        """count(*) = count(DISTINCT source) AND count(DISTINCT size(weights)) <= 1 AND
           count(*) = count_if(size(weights) > 1 AND forall(weights, weight -> weight BETWEEN 0 AND 1e100))"""
    )
    if not validation_df.first()[0]:
        raise ValueError(
            "Each source takes one schedule, all of one length, with finite weights of at least 0."
        )
    return weights_df.withColumn(
        "area", expr(_integral_sql("weights", "size(weights) - 1"))
    )


def _with_targets(
    sources: DataFrame, total_epochs: float, max_epochs: int
) -> DataFrame:
    """Allocate token targets by water-filling, redistributing the shortfall of capped sources to uncapped ones.

    ``rates`` is the schedule scaled to tokens per segment, so that it integrates to ``target``.
    """
    cap = col("source_size") * float(max_epochs)
    area = coalesce("area", lit(0.0))
    tokens_per_area, prev_num_capped = 0.0, -1
    while True:
        is_capped = area * tokens_per_area > cap
        uncapped_area = F.sum(when(~is_capped, area))
        totals = sources.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            uncapped_area,
        )
        total_size, num_capped, capped_size, remaining_area = totals.first()
        if num_capped <= prev_num_capped or not remaining_area:
            break
        tokens_per_area = (
            total_size * total_epochs - (capped_size or 0)
        ) / remaining_area
        prev_num_capped = num_capped
    targets = sources.withColumn("target", least(cap, area * tokens_per_area))
    rates = "transform(coalesce(weights, array(0D, 0D)), weight -> if(area > 0, weight * target / area, 0)) AS rates"
    return targets.selectExpr("source", "source_size", "target", rates)


def _with_position(
    df: DataFrame, demand: Column, total_rates: Sequence[float]
) -> DataFrame:
    """Add ``position``, the cumulative token demand of all sources at the time the row's source reaches ``demand``.

    Demand is quadratic within a segment, so solve for the time with a formula that also handles a constant rate.
    """
    df = df.withColumns({"demand": demand, "total_rates": lit(list(total_rates))})
    segment_idx = f"size(filter(sequence(1, size(rates) - 1), stretches -> {_integral_sql('rates', 'stretches')} < demand))"
    df = df.withColumn("stretch", expr(f"least({segment_idx}, size(rates) - 2)"))
    df = df.withColumn("rest", expr(f"demand - {_integral_sql('rates', 'stretch')}"))
    sqrt_discriminant = "sqrt(greatest(pow(rates[stretch], 2) + 2 * (rates[stretch + 1] - rates[stretch]) * rest, 0))"
    df = df.withColumn(
        "part",
        expr(
            f"coalesce(try_divide(2 * rest, rates[stretch] + {sqrt_discriminant}), 0)"
        ),
    )
    partial_integral = "part * (total_rates[stretch] + part * (total_rates[stretch + 1] - total_rates[stretch]) / 2)"
    return df.withColumn(
        "position",
        expr(f"{_integral_sql('total_rates', 'stretch')} + {partial_integral}"),
    )
