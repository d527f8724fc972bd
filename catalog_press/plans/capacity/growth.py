"""Table size changes and forecasts from daily snapshots."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, expr, greatest, lag, lit, try_divide, unix_date

from catalog_press.functions.days import parse_day
from catalog_press.plans.capacity.sizes import get_known_table_sizes
from catalog_press.sources.snapshots import Source, open_snapshots

MIN_OBSERVATIONS = 3


def compute_size_changes(tables: DataFrame) -> DataFrame:
    """Return a row for each day a table's size differs from its previous known size, regardless of gaps."""
    table_window = Window.partitionBy("gdid").orderBy("p_day")
    with_previous = get_known_table_sizes(tables, "p_day").withColumns(
        {
            "previous_day": lag("p_day").over(table_window),
            "previous_bytes": lag("size_bytes").over(table_window),
        }
    )
    return with_previous.filter("size_bytes != previous_bytes").selectExpr(
        "gdid",
        "p_day",
        "previous_day",
        "size_bytes",
        "size_bytes - previous_bytes AS change_bytes",
        "try_divide(size_bytes - previous_bytes, previous_bytes) AS growth_rate",
    )


def forecast_sizes(tables: DataFrame, days_ahead: int) -> DataFrame:
    """Forecast each table's size ``days_ahead`` calendar days after its last observation by linear regression.

    The least-squares sums use exact decimals. Floating-point rounding error would dominate the slope of a
    large, slowly growing table and give a constant-size table a nonzero slope.
    """
    points = get_known_table_sizes(tables, "p_day").select(
        "gdid",
        unix_date(parse_day()).cast("bigint").alias("x"),
        col("size_bytes").cast("decimal(19,0)").alias("y"),
    )
    trends = (
        points.filter("x IS NOT NULL")
        .groupBy("gdid")
        .agg(
            expr("int(count(*)) AS day_count"),
            expr("double(count(*) * sum(x * y) - sum(x) * sum(y)) AS covariation"),
            expr(
                "double(count(*) * sum(decimal(x) * x) - sum(decimal(x)) * sum(x)) AS variation"
            ),
            expr("double(sum(y)) / count(*) AS mean_bytes"),
            expr("(count(*) * max(x) - sum(x)) / count(*) AS days_past_mean"),
        )
        .filter(col("day_count") >= MIN_OBSERVATIONS)
        .withColumn("bytes_per_day", try_divide("covariation", "variation"))
    )
    forecast = col("mean_bytes") + col("bytes_per_day") * (
        col("days_past_mean") + days_ahead
    )
    return trends.select(
        "gdid",
        "day_count",
        "bytes_per_day",
        greatest(forecast, lit(0.0)).alias("forecast_bytes"),
    )


def storage_growth(spark: SparkSession, source: Source) -> DataFrame:
    """Report every table size change, to help detect runaway growth and accidental truncation."""
    return compute_size_changes(open_snapshots(spark, source).tables)


def storage_forecast(
    spark: SparkSession, source: Source, days_ahead: int = 30
) -> DataFrame:
    """Report each table's daily growth and projected size, assuming a linear trend."""
    return forecast_sizes(open_snapshots(spark, source).tables, days_ahead)
