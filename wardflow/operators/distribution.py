"""Exact quartiles, box plot statistics and histograms of integer, scale-2 decimal and floating-point columns.

Spark's exact ``percentile`` collects all distinct values of a group in one task. This module instead counts
values, aggregates the counts into coarse buckets, and revisits only the few buckets that contain a
quartile.

Integers and decimals are scaled to integer hundredths. Quartiles and fences are then multiples of 1/8, which
doubles represent exactly for values of up to 12 digits, so values on a fence or bin edge are classified correctly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
FENCE_FACTOR = 1.5

# For decimal(10,2) this bounds both steps: 100,000 distinct values per bucket, 200,000 buckets per group.
BUCKET_WIDTH = 100_000

# Floating-point values have no fixed scale, so use logarithmic buckets with a relative width of about 0.1%.
_FLOAT_BUCKET = "bigint(sign(value) * log1p(abs(value)) * 1000)"


def to_hundredths(column: str) -> Column:
    """Convert an integer or scale-2 decimal column to integer hundredths."""
    return expr(f"bigint({column} * 100L)")


def _is_float(df: DataFrame, column: str) -> bool:
    return dict(df.dtypes)[column] in ("float", "double")


def _scale_column(df: DataFrame, column: str) -> tuple[Column, int]:
    """Return the column scaled for computation, and its scale factor."""
    return (
        (col(column).cast("double"), 1)
        if _is_float(df, column)
        else (to_hundredths(column), 100)
    )


def value_counts(
    df: DataFrame, value: Column | str, by: Sequence[str] = ()
) -> DataFrame:
    """Count the occurrences (``n``) of each non-null ``value`` in each ``by`` group."""
    values = df.select(*by, value).toDF(*by, "value").filter("value IS NOT NULL")
    return values.groupBy(*by, "value").agg(expr("count(*) AS n"))


def quartiles(
    counts: DataFrame, by: Sequence[str] = (), bucket_width: int = BUCKET_WIDTH
) -> DataFrame:
    """Compute ``q1``, ``median``, ``q3`` and Tukey fences from integer or floating-point :func:`value_counts`.

    Returns one row per non-null group. The quartile at fraction p lies at position p * (n - 1) of the n sorted
    values, with linear interpolation.
    """
    # A non-nullable bucket gets no inferred null filter from the join below, so the counts are computed once.
    bucket = (
        _FLOAT_BUCKET if _is_float(counts, "value") else f"value div {bucket_width}"
    )
    bucketed = counts.selectExpr("*", f"coalesce({bucket}, 0) AS bucket")
    fractions = explode(lit(list(QUARTILES.values()))).alias("fraction")
    quartile_window = Window.partitionBy(*by, "fraction")

    # Find the one or two buckets around each quartile's position, and the number of values below each bucket.
    target_buckets = (
        bucketed.groupBy(*by, "bucket")
        .agg(expr("sum(n) AS in_bucket"))
        .select("*", fractions)
        .withColumn(
            "below",
            F.sum("in_bucket").over(quartile_window.orderBy("bucket"))
            - col("in_bucket"),
        )
        .withColumn(
            "position", col("fraction") * (F.sum("in_bucket").over(quartile_window) - 1)
        )
        .filter("position > below - 1 AND position < below + in_bucket")
    )
    running_window = quartile_window.orderBy("value")
    cumulative_count = F.min("below").over(running_window) + F.sum("n").over(
        running_window
    )

    def interpolate(fraction: float) -> Column:
        def min_sql(value: str, condition: str = "true") -> str:
            return f"min({value}) FILTER (WHERE fraction = {fraction} AND {condition})"

        low = min_sql("value", "through > floor(position)")
        high = min_sql("value", "through > ceil(position)")
        return expr(f"{low} + ({high} - {low}) * {min_sql('position % 1')}")

    fence_offset = f"{FENCE_FACTOR}D * (q3 - q1)"
    return (
        bucketed.join(target_buckets, [*by, "bucket"])
        .withColumn("through", cumulative_count)
        .groupBy(*by)
        .agg(
            *(interpolate(fraction).alias(name) for name, fraction in QUARTILES.items())
        )
        .selectExpr(
            "*",
            f"q1 - {fence_offset} AS lower_fence",
            f"q3 + {fence_offset} AS upper_fence",
        )
    )


def _with_quartiles(df: DataFrame, value: Column) -> DataFrame:
    """Return value counts with the overall quartiles and fences added to every row."""
    counts = value_counts(df, value)
    summary = quartiles(counts).selectExpr("struct(*)").scalar()
    return counts.withColumn("summary", summary).select("value", "n", "summary.*")


def box_statistics(df: DataFrame, column: str) -> DataFrame:
    """Return one row with the quartiles, whiskers (the most extreme values within the fences) and outlier count."""
    value, scale = _scale_column(df, column)
    return _with_quartiles(df, value).selectExpr(
        *(f"min({name}) / {scale} AS {name}" for name in QUARTILES),
        f"least(min(q1), min(if(value >= lower_fence, value, NULL))) / {scale} AS whisker_lo",
        f"greatest(min(q3), max(if(value <= upper_fence, value, NULL))) / {scale} AS whisker_hi",
        "coalesce(sum(if(value < lower_fence OR value > upper_fence, n, 0)), 0) AS outlier_count",
    )


def high_outlier_summary(df: DataFrame, column: str) -> DataFrame:
    """Return one row with Q1, Q3, the IQR, the upper fence, the total count and the count above the fence."""
    value, scale = _scale_column(df, column)
    return _with_quartiles(df, value).selectExpr(
        f"min(q1) / {scale} AS q1",
        f"min(q3) / {scale} AS q3",
        f"min(q3 - q1) / {scale} AS iqr",
        f"min(upper_fence) / {scale} AS upper_threshold",
        "coalesce(sum(n), 0) AS total_obs",
        "coalesce(sum(if(value > upper_fence, n, 0)), 0) AS outlier_count",
    )


def histogram(df: DataFrame, column: str, bins: int) -> DataFrame:
    """Return counts ``n`` for ``bins`` equal-width bins from the minimum to the maximum, including empty bins.

    Bins are half-open, ``[lo, hi)``, except the last, which includes ``hi``. If all values are equal, the
    range is padded by 0.5 on each side. The result is empty if there are no non-null values.
    """
    value, scale = _scale_column(df, column)
    half_unit = "50"
    bin_index = f"(value - span.low) * {bins} div (span.high - span.low)"
    if _is_float(df, column):
        # Scaling by a power of two is lossless and prevents overflow on the widest range.
        scale = 0.5 ** (bins.bit_length() + 1)
        value, half_unit = value * scale, f"{scale / 2}D"
        bin_index = (
            f"floor(try_divide((value - span.low) * {bins}, span.high - span.low))"
        )
    values = df.select(value.alias("value")).filter("value IS NOT NULL")
    padding = f"if(min(value) = max(value), {half_unit}, 0)"
    value_range = values.selectExpr(
        f"struct(min(value) - {padding} AS low, max(value) + {padding} AS high)"
    ).scalar()
    bin_counts = (
        values.withColumn("span", value_range)
        .groupBy(expr(f"least({bin_index}, {bins - 1}) AS id"))
        .agg(expr("count(*) AS n"))
    )
    return (
        df.sparkSession.range(bins, numPartitions=1)
        .join(bin_counts, "id", "left")
        .withColumn("span", value_range)
        .filter("span.low IS NOT NULL")
        .selectExpr(
            "int(id) AS bin",
            f"(span.low * ({bins} - id) + span.high * id) / {scale * bins}D AS lo",
            f"(span.low * ({bins} - id - 1) + span.high * (id + 1)) / {scale * bins}D AS hi",
            "coalesce(n, 0) AS n",
        )
    )
