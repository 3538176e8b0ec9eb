"""Monthly transaction questions: counts, means, running totals, trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import monthly as M
from ledgerlens.sources.tables import transactions

# A row's month in DuckDB: the same range guard and 'MM-YYYY' label.
# Every SQL constant below repeats it inline so each stays self-contained.


def monthly_tx_counts(spark: SparkSession, root: str) -> DataFrame:
    """Transactions per UTC month."""
    return M.count_per_month(transactions(spark, root))


MONTHLY_TX_COUNTS_SQL = """
SELECT strftime(make_timestamp(block_timestamp * 1000000), '%m-%Y') AS month,
       count(*) AS tx_count
FROM ledger_txs
WHERE block_timestamp BETWEEN -62135596800 AND 253402300799
GROUP BY 1
"""


def monthly_avg_tx_value(spark: SparkSession, root: str) -> DataFrame:
    """Exact total and mean transaction value per UTC month."""
    return M.avg_value_per_month(transactions(spark, root))


MONTHLY_AVG_TX_VALUE_SQL = """
SELECT strftime(make_timestamp(block_timestamp * 1000000), '%m-%Y') AS month,
       count(*) AS tx_count,
       CAST(sum(value) AS DECIMAL(38,0)) AS total_value,
       CAST(sum(value) AS DOUBLE) / count(*) AS avg_value
FROM ledger_txs
WHERE block_timestamp BETWEEN -62135596800 AND 253402300799 AND value IS NOT NULL
GROUP BY 1
"""


def monthly_gas_price_and_gas(spark: SparkSession, root: str) -> DataFrame:
    """Mean gas price and mean gas limit per month, from rows holding both."""
    return M.gas_price_and_gas_per_month(transactions(spark, root))


MONTHLY_GAS_PRICE_AND_GAS_SQL = """
SELECT strftime(make_timestamp(block_timestamp * 1000000), '%m-%Y') AS month,
       count(*) AS tx_count,
       CAST(sum(gas_price) AS DOUBLE) / count(*) AS avg_gas_price,
       CAST(sum(gas) AS DOUBLE) / count(*) AS avg_gas
FROM ledger_txs
WHERE block_timestamp BETWEEN -62135596800 AND 253402300799
  AND gas IS NOT NULL AND gas_price IS NOT NULL
GROUP BY 1
"""


def overall_avg_gas(spark: SparkSession, root: str) -> DataFrame:
    """One mean of gas over rows with value and gas."""
    return M.overall_avg_gas(transactions(spark, root))


OVERALL_AVG_GAS_SQL = """
SELECT count(*) AS n_tx,
       CASE WHEN count(*) > 0 THEN CAST(sum(gas) AS DOUBLE) / count(*) END AS avg_gas
FROM ledger_txs
WHERE value IS NOT NULL AND gas IS NOT NULL
"""


def monthly_series_in_date_order(spark: SparkSession, root: str) -> DataFrame:
    """The four chart series in calendar order."""
    return M.monthly_series_in_date_order(transactions(spark, root))


MONTHLY_SERIES_IN_DATE_ORDER_SQL = """
WITH m AS (
  SELECT strftime(make_timestamp(block_timestamp * 1000000), '%m-%Y') AS month,
         date_trunc('month', make_timestamp(block_timestamp * 1000000))::DATE AS month_start,
         count(*) AS tx_count,
         count(value) AS n_value, sum(value) AS s_value,
         count(*) FILTER (WHERE gas IS NOT NULL AND gas_price IS NOT NULL) AS n_gas,
         sum(gas_price) FILTER (WHERE gas IS NOT NULL AND gas_price IS NOT NULL) AS s_price,
         sum(gas) FILTER (WHERE gas IS NOT NULL AND gas_price IS NOT NULL) AS s_gas
  FROM ledger_txs
  WHERE block_timestamp BETWEEN -62135596800 AND 253402300799
  GROUP BY 1, 2
), s AS (
  SELECT 'tx_count' AS series, month, month_start, CAST(tx_count AS DOUBLE) AS measure FROM m
  UNION ALL
  SELECT 'avg_value', month, month_start, CAST(s_value AS DOUBLE) / n_value FROM m WHERE n_value > 0
  UNION ALL
  SELECT 'avg_gas_price', month, month_start, CAST(s_price AS DOUBLE) / n_gas FROM m WHERE n_gas > 0
  UNION ALL
  SELECT 'avg_gas', month, month_start, CAST(s_gas AS DOUBLE) / n_gas FROM m WHERE n_gas > 0
)
SELECT series, month, month_start, measure,
       CAST(row_number() OVER (PARTITION BY series ORDER BY month_start) AS INTEGER) AS seq
FROM s
"""


def tx_month_labels(spark: SparkSession, root: str) -> DataFrame:
    """Every transaction row with its month label and month start."""
    return M.with_month_labels(transactions(spark, root))


TX_MONTH_LABELS_SQL = """
SELECT hash, block_hash, block_timestamp,
       CASE WHEN block_timestamp BETWEEN -62135596800 AND 253402300799
            THEN strftime(make_timestamp(block_timestamp * 1000000), '%m-%Y') END AS month,
       CASE WHEN block_timestamp BETWEEN -62135596800 AND 253402300799
            THEN date_trunc('month', make_timestamp(block_timestamp * 1000000))::DATE END AS month_start
FROM ledger_txs
"""


def monthly_tx_summary(spark: SparkSession, root: str) -> DataFrame:
    """All monthly transaction measures in one table."""
    return M.monthly_measures(transactions(spark, root))


MONTHLY_TX_SUMMARY_SQL = """
SELECT strftime(make_timestamp(block_timestamp * 1000000), '%m-%Y') AS month,
       date_trunc('month', make_timestamp(block_timestamp * 1000000))::DATE AS month_start,
       count(*) AS tx_count,
       count(value) AS n_value,
       CAST(coalesce(sum(value), 0) AS DECIMAL(38,0)) AS total_value,
       CASE WHEN count(value) > 0 THEN CAST(sum(value) AS DOUBLE) / count(value) END AS avg_value,
       count(*) FILTER (WHERE gas IS NOT NULL AND gas_price IS NOT NULL) AS n_gas,
       CAST(coalesce(sum(gas) FILTER (WHERE gas IS NOT NULL AND gas_price IS NOT NULL), 0) AS BIGINT) AS total_gas,
       CAST(sum(gas) FILTER (WHERE gas IS NOT NULL AND gas_price IS NOT NULL) AS DOUBLE)
         / nullif(count(*) FILTER (WHERE gas IS NOT NULL AND gas_price IS NOT NULL), 0) AS avg_gas,
       CAST(sum(gas_price) FILTER (WHERE gas IS NOT NULL AND gas_price IS NOT NULL) AS DOUBLE)
         / nullif(count(*) FILTER (WHERE gas IS NOT NULL AND gas_price IS NOT NULL), 0) AS avg_gas_price
FROM ledger_txs
WHERE block_timestamp BETWEEN -62135596800 AND 253402300799
GROUP BY 1, 2
"""


def daily_tx_counts(spark: SparkSession, root: str) -> DataFrame:
    """Transactions and exact value per UTC day."""
    return M.daily_counts(transactions(spark, root))


DAILY_TX_COUNTS_SQL = """
SELECT make_timestamp(block_timestamp * 1000000)::DATE AS day,
       count(*) AS tx_count,
       CAST(coalesce(sum(value), 0) AS DECIMAL(38,0)) AS total_value
FROM ledger_txs
WHERE block_timestamp BETWEEN -62135596800 AND 253402300799
GROUP BY 1
"""


def cumulative_tx_counts(spark: SparkSession, root: str) -> DataFrame:
    """Monthly counts with their running total in calendar order."""
    return M.cumulative_counts(transactions(spark, root))


CUMULATIVE_TX_COUNTS_SQL = """
WITH m AS (
  SELECT strftime(make_timestamp(block_timestamp * 1000000), '%m-%Y') AS month,
         date_trunc('month', make_timestamp(block_timestamp * 1000000))::DATE AS month_start,
         count(*) AS tx_count
  FROM ledger_txs
  WHERE block_timestamp BETWEEN -62135596800 AND 253402300799
  GROUP BY 1, 2
)
SELECT month, month_start, tx_count,
       CAST(sum(tx_count) OVER (ORDER BY month_start) AS BIGINT) AS cumulative_count
FROM m
"""


def monthly_growth_rates(spark: SparkSession, root: str) -> DataFrame:
    """Month-over-month change in transaction count."""
    return M.growth_rates(transactions(spark, root))


MONTHLY_GROWTH_RATES_SQL = """
WITH m AS (
  SELECT strftime(make_timestamp(block_timestamp * 1000000), '%m-%Y') AS month,
         date_trunc('month', make_timestamp(block_timestamp * 1000000))::DATE AS month_start,
         count(*) AS tx_count
  FROM ledger_txs
  WHERE block_timestamp BETWEEN -62135596800 AND 253402300799
  GROUP BY 1, 2
)
SELECT a.month, a.tx_count, b.tx_count AS prev_count,
       CAST(a.tx_count AS DOUBLE) / b.tx_count - 1 AS growth
FROM m a LEFT JOIN m b ON b.month_start = a.month_start - INTERVAL 1 MONTH
"""


def rolling_avg_gas_price(spark: SparkSession, root: str) -> DataFrame:
    """Three-month row-weighted rolling mean gas price."""
    return M.rolling_avg_gas_price(transactions(spark, root))


ROLLING_AVG_GAS_PRICE_SQL = """
WITH m AS (
  SELECT strftime(make_timestamp(block_timestamp * 1000000), '%m-%Y') AS month,
         year(make_timestamp(block_timestamp * 1000000)) * 12
           + month(make_timestamp(block_timestamp * 1000000)) AS idx,
         count(*) AS n, sum(gas_price) AS s
  FROM ledger_txs
  WHERE block_timestamp BETWEEN -62135596800 AND 253402300799 AND gas_price IS NOT NULL
  GROUP BY 1, 2
)
SELECT a.month, CAST(a.s AS DOUBLE) / a.n AS avg_gas_price,
       CAST(sum(b.s) AS DOUBLE) / sum(b.n) AS rolling_avg_gas_price,
       CAST(count(*) AS INTEGER) AS months_covered
FROM m a JOIN m b ON b.idx BETWEEN a.idx - 2 AND a.idx
GROUP BY a.month, a.s, a.n
"""


def zero_value_share_per_month(spark: SparkSession, root: str) -> DataFrame:
    """Share of transactions moving no value, per month."""
    return M.zero_value_share(transactions(spark, root))


ZERO_VALUE_SHARE_PER_MONTH_SQL = """
SELECT strftime(make_timestamp(block_timestamp * 1000000), '%m-%Y') AS month,
       count(*) AS n_tx,
       count(*) FILTER (WHERE value = 0) AS n_zero,
       CAST(count(*) FILTER (WHERE value = 0) AS DOUBLE) / count(*) AS zero_share
FROM ledger_txs
WHERE block_timestamp BETWEEN -62135596800 AND 253402300799 AND value IS NOT NULL
GROUP BY 1
"""


def monthly_max_fee_spend(spark: SparkSession, root: str) -> DataFrame:
    """Exact upper bound of fees (gas limit x gas price) per month."""
    return M.max_fee_spend(transactions(spark, root))


MONTHLY_MAX_FEE_SPEND_SQL = """
SELECT strftime(make_timestamp(block_timestamp * 1000000), '%m-%Y') AS month,
       count(*) AS n_tx,
       CAST(sum(CAST(gas AS HUGEINT) * CAST(gas_price AS HUGEINT)) AS DECIMAL(38,0)) AS total_max_fee,
       CAST(sum(CAST(gas AS HUGEINT) * CAST(gas_price AS HUGEINT)) AS DOUBLE) / count(*) AS avg_max_fee
FROM ledger_txs
WHERE block_timestamp BETWEEN -62135596800 AND 253402300799
  AND gas IS NOT NULL AND gas_price IS NOT NULL
GROUP BY 1
"""


def gas_price_percentiles_per_month(spark: SparkSession, root: str) -> DataFrame:
    """Exact nearest-rank median, 90th and 99th percentile gas price per month."""
    return M.gas_price_percentiles(transactions(spark, root))


GAS_PRICE_PERCENTILES_PER_MONTH_SQL = """
WITH r AS (
  SELECT strftime(make_timestamp(block_timestamp * 1000000), '%m-%Y') AS month, gas_price,
         row_number() OVER (PARTITION BY strftime(make_timestamp(block_timestamp * 1000000), '%m-%Y')
                            ORDER BY gas_price) AS rn,
         count(*) OVER (PARTITION BY strftime(make_timestamp(block_timestamp * 1000000), '%m-%Y')) AS n
  FROM ledger_txs
  WHERE block_timestamp BETWEEN -62135596800 AND 253402300799 AND gas_price IS NOT NULL
)
SELECT month, max(n) AS n_tx, min(gas_price) AS min_gas_price,
       min(gas_price) FILTER (WHERE rn * 100 >= n * 50) AS p50,
       min(gas_price) FILTER (WHERE rn * 100 >= n * 90) AS p90,
       min(gas_price) FILTER (WHERE rn * 100 >= n * 99) AS p99,
       max(gas_price) AS max_gas_price
FROM r GROUP BY month
"""


def gas_price_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Rows priced more than three standard deviations above their month's mean."""
    return M.gas_price_outliers(transactions(spark, root))


GAS_PRICE_OUTLIERS_SQL = """
WITH r AS (
  SELECT hash, block_hash, gas_price,
         strftime(make_timestamp(block_timestamp * 1000000), '%m-%Y') AS month
  FROM ledger_txs
  WHERE block_timestamp BETWEEN -62135596800 AND 253402300799 AND gas_price IS NOT NULL
), s AS (
  SELECT month, CAST(sum(gas_price) AS DOUBLE) / count(*) AS month_mean,
         stddev_pop(CAST(gas_price AS DOUBLE)) AS month_std
  FROM r GROUP BY month
)
SELECT r.hash, r.block_hash, r.month, r.gas_price, s.month_mean, s.month_std
FROM r JOIN s USING (month)
WHERE CAST(r.gas_price AS DOUBLE) > s.month_mean + 3 * s.month_std
"""


def monthly_tx_count_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Next three months of transaction counts from a log-linear trend."""
    return M.forecast_counts(transactions(spark, root))


MONTHLY_TX_COUNT_FORECAST_SQL = """
WITH m AS (
  SELECT (year(make_timestamp(block_timestamp * 1000000)) - 1970) * 12
           + month(make_timestamp(block_timestamp * 1000000)) - 1 AS t,
         count(*) AS c
  FROM ledger_txs
  WHERE block_timestamp BETWEEN -62135596800 AND 253402300799
  GROUP BY 1
), f AS (
  SELECT max(t) AS last_t, count(*) AS n,
         regr_slope(ln(c), t) AS b, regr_intercept(ln(c), t) AS a
  FROM m WHERE t > (SELECT max(t) FROM m) - 12
), h AS (SELECT unnest([1, 2, 3]) AS k)
SELECT strftime(make_date(CAST((last_t + k) // 12 + 1970 AS BIGINT),
                          CAST((last_t + k) % 12 + 1 AS BIGINT), 1), '%m-%Y') AS month,
       CAST(last_t + k AS INTEGER) AS t,
       exp(a + b * (last_t + k)) AS forecast
FROM f, h WHERE n >= 2
"""
