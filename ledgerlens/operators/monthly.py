"""Monthly and daily transaction series.

Every series is one scan of the transaction table and one two-phase
aggregation keyed by the month: each task folds its rows into per-month
partial sums before the shuffle, so a month holding a third of the data
costs no more shuffle than any other.  Month labels are 'MM-YYYY' in UTC;
rows whose timestamp is null or outside years 1-9999 have no month.

Sums of wei are exact DECIMAL(38,0); only the final means are doubles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.time import (label_to_month_start, month_index, month_label,
                                       month_start, utc_day, valid_ts)
from ledgerlens.operators.percentiles import exact_percentiles

WEI = "decimal(38,0)"


def with_month(tx: DataFrame, ts: str = "block_timestamp") -> DataFrame:
    """Rows that have a month, with ``month`` ('MM-YYYY') added."""
    return tx.where(valid_ts(ts)).withColumn("month", month_label(ts))


def with_month_labels(tx: DataFrame) -> DataFrame:
    """Every transaction row with its UTC month label and month start (null when out of range)."""
    return tx.select("hash", "block_hash", "block_timestamp",
                     month_label("block_timestamp").alias("month"),
                     month_start("block_timestamp").alias("month_start"))


def _mean(total, n):
    return F.when(n > 0, total.cast("double") / n)


def count_per_month(tx: DataFrame) -> DataFrame:
    """Transactions per month; a row counts whatever its other fields hold."""
    return with_month(tx).groupBy("month").agg(F.count(F.lit(1)).alias("tx_count"))


def avg_value_per_month(tx: DataFrame) -> DataFrame:
    """Exact total and mean value per month over rows with a value."""
    rows = with_month(tx.where(F.col("value").isNotNull()))
    agg = rows.groupBy("month").agg(F.count(F.lit(1)).alias("tx_count"),
                                    F.sum("value").cast(WEI).alias("total_value"))
    return agg.withColumn("avg_value", _mean(F.col("total_value"), F.col("tx_count")))


def gas_price_and_gas_per_month(tx: DataFrame) -> DataFrame:
    """Mean gas price and mean gas per month from rows holding both fields."""
    rows = with_month(tx.where(F.col("gas").isNotNull() & F.col("gas_price").isNotNull()))
    agg = rows.groupBy("month").agg(F.count(F.lit(1)).alias("tx_count"),
                                    F.sum("gas_price").alias("_sum_price"),
                                    F.sum("gas").alias("_sum_gas"))
    return agg.select("month", "tx_count",
                      _mean(F.col("_sum_price"), F.col("tx_count")).alias("avg_gas_price"),
                      _mean(F.col("_sum_gas"), F.col("tx_count")).alias("avg_gas"))


def overall_avg_gas(tx: DataFrame) -> DataFrame:
    """One row: rows with value and gas, and their mean gas (null when none)."""
    rows = tx.where(F.col("value").isNotNull() & F.col("gas").isNotNull())
    agg = rows.agg(F.count(F.lit(1)).alias("n_tx"), F.sum("gas").alias("_sum_gas"))
    return agg.select("n_tx", _mean(F.col("_sum_gas"), F.col("n_tx")).alias("avg_gas"))


def monthly_measures(tx: DataFrame) -> DataFrame:
    """All monthly measures from a single aggregation (one scan, one shuffle)."""
    has_value = F.col("value").isNotNull()
    has_gas = F.col("gas").isNotNull() & F.col("gas_price").isNotNull()
    agg = with_month(tx).groupBy("month").agg(
        F.count(F.lit(1)).alias("tx_count"),
        F.count(F.when(has_value, 1)).alias("n_value"),
        F.sum(F.when(has_value, F.col("value"))).alias("_sum_value"),
        F.count(F.when(has_gas, 1)).alias("n_gas"),
        F.sum(F.when(has_gas, F.col("gas"))).alias("_sum_gas"),
        F.sum(F.when(has_gas, F.col("gas_price"))).alias("_sum_price"),
    )
    return agg.select(
        "month", label_to_month_start(F.col("month")).alias("month_start"), "tx_count",
        "n_value", F.coalesce(F.col("_sum_value"), F.lit(0)).cast(WEI).alias("total_value"),
        _mean(F.col("_sum_value"), F.col("n_value")).alias("avg_value"),
        "n_gas", F.coalesce(F.col("_sum_gas"), F.lit(0)).cast("bigint").alias("total_gas"),
        _mean(F.col("_sum_gas"), F.col("n_gas")).alias("avg_gas"),
        _mean(F.col("_sum_price"), F.col("n_gas")).alias("avg_gas_price"),
    )


def monthly_series_in_date_order(tx: DataFrame) -> DataFrame:
    """The four chart series (count, mean value, mean gas price, mean gas) as
    long rows numbered in calendar order within each series."""
    m = monthly_measures(tx)
    series = F.explode(F.array(
        F.struct(F.lit("tx_count").alias("series"), F.col("tx_count").cast("double").alias("measure"),
                 F.col("tx_count").alias("n")),
        F.struct(F.lit("avg_value").alias("series"), F.col("avg_value").alias("measure"),
                 F.col("n_value").alias("n")),
        F.struct(F.lit("avg_gas_price").alias("series"), F.col("avg_gas_price").alias("measure"),
                 F.col("n_gas").alias("n")),
        F.struct(F.lit("avg_gas").alias("series"), F.col("avg_gas").alias("measure"),
                 F.col("n_gas").alias("n")),
    )).alias("s")
    long = m.select("month", "month_start", series).where(F.col("s.n") > 0)
    long = long.select(F.col("s.series").alias("series"), "month", "month_start",
                       F.col("s.measure").alias("measure"))
    w = Window.partitionBy("series").orderBy("month_start")
    return long.withColumn("seq", F.row_number().over(w))


def series_in_date_order(series: DataFrame, month: str = "month") -> DataFrame:
    """Any monthly series keyed by an 'MM-YYYY' label, with ``month_start`` and in calendar order.

    Text order would put 01-2016 before 12-2015; the parsed first day of
    the month sorts correctly.
    """
    return (series.withColumn("month_start", label_to_month_start(F.col(month)))
            .orderBy("month_start"))


def daily_counts(tx: DataFrame) -> DataFrame:
    """Transactions and exact value per UTC day."""
    rows = tx.where(valid_ts("block_timestamp")).withColumn("day", utc_day("block_timestamp"))
    agg = rows.groupBy("day").agg(F.count(F.lit(1)).alias("tx_count"),
                                  F.sum("value").alias("_v"))
    return agg.select("day", "tx_count", F.coalesce(F.col("_v"), F.lit(0)).cast(WEI).alias("total_value"))


def _counts_with_start(tx: DataFrame) -> DataFrame:
    return count_per_month(tx).withColumn("month_start", label_to_month_start(F.col("month")))


def cumulative_counts(tx: DataFrame) -> DataFrame:
    """Monthly counts with their running total in calendar order.

    The window runs over the monthly aggregate (one row per month), not
    over transactions.
    """
    c = _counts_with_start(tx)
    w = Window.orderBy("month_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return c.select("month", "month_start", "tx_count",
                    F.sum("tx_count").over(w).cast("bigint").alias("cumulative_count"))


def growth_rates(tx: DataFrame) -> DataFrame:
    """Month-over-month change; the previous month must be the adjacent calendar month."""
    c = _counts_with_start(tx).withColumn("_idx", month_index(F.col("month_start")))
    w = Window.orderBy("_idx")
    prev_idx = F.lag("_idx").over(w)
    prev = F.when(prev_idx == F.col("_idx") - 1, F.lag("tx_count").over(w))
    out = c.withColumn("prev_count", prev)
    return out.select("month", "tx_count", "prev_count",
                      F.when(F.col("prev_count").isNotNull(),
                             F.col("tx_count") / F.col("prev_count") - 1).alias("growth"))


def rolling_avg_gas_price(tx: DataFrame, months: int = 3) -> DataFrame:
    """Row-weighted mean gas price over each month and the ``months - 1`` calendar months before."""
    rows = with_month(tx.where(F.col("gas_price").isNotNull()))
    agg = rows.groupBy("month").agg(F.count(F.lit(1)).alias("_n"), F.sum("gas_price").alias("_s"))
    agg = agg.withColumn("_idx", month_index(label_to_month_start(F.col("month"))))
    w = Window.orderBy("_idx").rangeBetween(-(months - 1), 0)
    return agg.select(
        "month",
        (F.col("_s").cast("double") / F.col("_n")).alias("avg_gas_price"),
        (F.sum("_s").over(w).cast("double") / F.sum("_n").over(w)).alias("rolling_avg_gas_price"),
        F.count(F.lit(1)).over(w).cast("int").alias("months_covered"))


def zero_value_share(tx: DataFrame) -> DataFrame:
    rows = with_month(tx.where(F.col("value").isNotNull()))
    agg = rows.groupBy("month").agg(F.count(F.lit(1)).alias("n_tx"),
                                    F.count(F.when(F.col("value") == 0, 1)).alias("n_zero"))
    return agg.withColumn("zero_share", F.col("n_zero") / F.col("n_tx"))


def max_fee_spend(tx: DataFrame) -> DataFrame:
    """Exact sum of gas limit x gas price per month: an upper bound on fees paid."""
    rows = with_month(tx.where(F.col("gas").isNotNull() & F.col("gas_price").isNotNull()))
    fee = (F.col("gas").cast(WEI) * F.col("gas_price")).cast(WEI)
    agg = rows.groupBy("month").agg(F.count(F.lit(1)).alias("n_tx"),
                                    F.sum(fee).cast(WEI).alias("total_max_fee"))
    return agg.withColumn("avg_max_fee", F.col("total_max_fee").cast("double") / F.col("n_tx"))


def gas_price_percentiles(tx: DataFrame, percents=(50, 90, 99)) -> DataFrame:
    """Exact nearest-rank percentiles of gas price per month.

    Rows are first folded to (month, price, count), as prices repeat heavily, and only prices in
    the ranges that hold a percentile are put in order.
    """
    rows = with_month(tx.where(F.col("gas_price").isNotNull()))
    per_price = rows.groupBy("month", "gas_price").agg(F.count(F.lit(1)).alias("n"))
    limits = per_price.groupBy("month").agg(F.sum("n").alias("n_tx"), F.min("gas_price").alias("min_gas_price"),
                                            F.max("gas_price").alias("max_gas_price"))
    found = limits.join(exact_percentiles(per_price, ["month"], "gas_price", "n", tuple(percents)), "month")
    return found.select("month", "n_tx", "min_gas_price", *[f"p{p}" for p in percents], "max_gas_price")


def gas_price_outliers(tx: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Rows priced above mean + ``sigmas`` population standard deviations of their month.

    The per-month statistics have one row per month, a size bounded by the
    calendar, so they are broadcast to the row scan.
    """
    rows = with_month(tx.where(F.col("gas_price").isNotNull()))
    stats = rows.groupBy("month").agg(
        (F.sum("gas_price").cast("double") / F.count(F.lit(1))).alias("month_mean"),
        F.stddev_pop(F.col("gas_price").cast("double")).alias("month_std"))
    joined = rows.join(F.broadcast(stats), "month")
    return (joined.where(F.col("gas_price").cast("double") >
                         F.col("month_mean") + F.lit(sigmas) * F.col("month_std"))
            .select("hash", "block_hash", "month", "gas_price", "month_mean", "month_std"))


def forecast_counts(tx: DataFrame, window_months: int = 12, horizon: int = 3) -> DataFrame:
    """Log-linear trend of monthly counts over the last ``window_months``
    calendar months, extended ``horizon`` months ahead.

    Least squares is done with five sums in one aggregation; times are
    centred on the latest month to keep the normal equations well
    conditioned.  Empty when fewer than two months are fitted.
    """
    c = _counts_with_start(tx).withColumn("_t", month_index(F.col("month_start")))
    last = c.agg(F.max("_t")).scalar()
    fit = (c.where(F.col("_t") > last - window_months)
           .withColumn("_x", (F.col("_t") - last).cast("double"))
           .withColumn("_y", F.log(F.col("tx_count").cast("double")))
           .agg(F.max("_t").alias("_last"), F.count(F.lit(1)).alias("_n"),
                F.sum("_x").alias("_sx"), F.sum("_y").alias("_sy"),
                F.sum(F.col("_x") * F.col("_x")).alias("_sxx"),
                F.sum(F.col("_x") * F.col("_y")).alias("_sxy"))
           .where(F.col("_n") >= 2))
    slope = ((F.col("_n") * F.col("_sxy") - F.col("_sx") * F.col("_sy")) /
             (F.col("_n") * F.col("_sxx") - F.col("_sx") * F.col("_sx")))
    fit = fit.withColumn("_b", slope).withColumn("_a", (F.col("_sy") - F.col("_b") * F.col("_sx")) / F.col("_n"))
    ahead = fit.select("_last", "_a", "_b", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("_h"))
    t = F.col("_last") + F.col("_h")
    start = F.make_date((F.floor(t / 12) + 1970).cast("int"), (F.pmod(t, F.lit(12)) + 1).cast("int"), F.lit(1))
    return ahead.select(F.date_format(start, "MM-yyyy").alias("month"), t.cast("int").alias("t"),
                        F.exp(F.col("_a") + F.col("_b") * F.col("_h")).alias("forecast"))
