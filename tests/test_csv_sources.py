"""Raw CSV scans and the original analyses on small hand-made files with odd rows."""

import decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import blocks as B
from ledgerlens.operators import monthly as M
from ledgerlens.operators import recipients as R
from ledgerlens.sources.delivery_lines import scan_csv

# Small invented files: shortened addresses and hashes, one bad field per
# kind, lines with too few and too many fields.
TRANSACTIONS_CSV = """c0,c1,c2,c3,c4,c5,to_address,value,gas,gas_price,c10,block_timestamp,c12,c13,c14
t1,,,,,,0xa,20000000000000000000,21000,50,,1441065599,,,
t2,,,,,,0xa,10000000000000000001,41000,70,,1441065600,,,
t3,,,,,,0xb,5,30000,10,,1451606400,,,
t4,,,,,,,7,50000,30,,1451606401,,,
t5,,,,,,0xc,5,10000,20,,1451606402,,,
t6,,,,,,0xa,n/a,90000,40,,1451606403,,,
t7,,,,,,0xd,3,28000,,,1451606404,,,
t8,,,,,,0xb,9,1,1,,1451606405,,
t9,,,,,,0xb,9,1,1,"x,y",1451606406,,,
"""

CONTRACTS_CSV = """address,c1,c2,c3,c4,c5
0xa,,,,,
0xb,,,,,
0xb,,,,,
0xc,,,,,
0xe,,,,,
0xd,,"x,y",,,
"""

BLOCKS_CSV = """c0,c1,c2,c3,sha3_uncles,logs_bloom,transactions_root,state_root,receipts_root,miner,c10,c11,size,c13,c14,c15,c16,c17,c18
b1,,,,0x11,0x0000,0x22,0x33,0x44,0xf1,,,500,,,,,,
b2,,,,0x11,0x0000,0x22,0x33,0x44,0xf1,,,700,,,,,,
b3,,,,0x11,,0x22,0x33,0x44,0xf2,,,1200,,,,,,
b4,,,,0x11,0x0000,0x22,0x33,0x44,0xf3,,,big,,,,,,
b5,short
"""


@pytest.fixture(scope="module")
def frames(spark, tmp_path_factory):
    d = tmp_path_factory.mktemp("csv")
    for name, text in (("transactions", TRANSACTIONS_CSV), ("contracts", CONTRACTS_CSV), ("blocks", BLOCKS_CSV)):
        (d / f"{name}.csv").write_text(text)
    tx = scan_csv(spark, str(d / "transactions.csv"), "transactions")
    contracts = scan_csv(spark, str(d / "contracts.csv"), "contracts")
    blocks = scan_csv(spark, str(d / "blocks.csv"), "blocks")
    return tx, contracts, blocks, d


def as_dict(df, k, v):
    return {r[k]: r[v] for r in df.collect()}


def test_scans_drop_wrong_field_counts(frames):
    tx, contracts, blocks, _ = frames
    assert (tx.count(), contracts.count(), blocks.count()) == (7, 5, 4)


def test_header_false_keeps_header_line(spark, frames):
    _, _, _, d = frames
    assert scan_csv(spark, str(d / "blocks.csv"), "blocks", header=False).count() == 5


def test_monthly_counts_and_means(frames):
    tx = frames[0]
    assert as_dict(M.count_per_month(tx), "month", "tx_count") == {"08-2015": 1, "09-2015": 1, "01-2016": 5}
    assert as_dict(M.avg_value_per_month(tx), "month", "avg_value") == {"08-2015": 2e19, "09-2015": 1e19,
                                                                         "01-2016": 5.0}
    g = M.gas_price_and_gas_per_month(tx)
    assert as_dict(g, "month", "avg_gas_price") == {"08-2015": 50.0, "09-2015": 70.0, "01-2016": 25.0}
    assert as_dict(g, "month", "avg_gas") == {"08-2015": 21000.0, "09-2015": 41000.0, "01-2016": 45000.0}
    assert M.overall_avg_gas(tx).first()["avg_gas"] == 30000.0


def test_exact_value_totals(frames):
    tx = frames[0]
    totals = as_dict(R.value_by_recipient(tx), "to_address", "total_value")
    assert totals == {"0xa": decimal.Decimal("30000000000000000001"), "0xb": 5, "0xc": 5, "0xd": 3, None: 7}


def test_top_contracts_and_their_gas(frames):
    tx, contracts, _, _ = frames
    top = R.top_contracts_by_value(tx, contracts).collect()
    assert [(r["rank"], r["address"]) for r in top] == [(1, "0xa"), (2, "0xb"), (3, "0xc")]
    joined = R.contract_value_totals(tx, contracts).collect()
    assert sorted(r["address"] for r in joined) == ["0xa", "0xb", "0xb", "0xc"]
    gas = as_dict(R.avg_gas_of_top_contracts(tx, contracts), "address", "avg_gas")
    assert gas == {"0xa": 31000.0, "0xb": 30000.0, "0xc": 10000.0}


def test_miners_and_overhead(frames):
    blocks = frames[2]
    top = B.top_miners_by_size(blocks).collect()
    assert [(r["miner"], r["total_size"]) for r in top] == [("0xf1", 1200), ("0xf2", 1200)]
    over = as_dict(B.header_overhead(blocks), "column_name", "n_chars")
    assert over == {"sha3_uncles": 16, "logs_bloom": 18, "transactions_root": 16, "state_root": 16,
                    "receipts_root": 16, "total": 82}


def test_recipients_by_gas_ranking(frames):
    tx = frames[0]
    top = R.top_recipients_by_gas(tx).collect()
    assert [(r["to_address"], r["total_gas"]) for r in top] == [("0xa", 152000), ("0xb", 30000),
                                                                  ("0xd", 28000), ("0xc", 10000)]


def test_empty_input(spark, tmp_path):
    p = tmp_path / "empty.csv"
    p.write_text("h\n")
    tx = scan_csv(spark, str(p), "transactions")
    assert M.count_per_month(tx).count() == 0
    row = M.overall_avg_gas(tx).first()
    assert row["n_tx"] == 0 and row["avg_gas"] is None
    blocks = scan_csv(spark, str(p), "blocks")
    assert as_dict(B.header_overhead(blocks), "column_name", "n_chars")["total"] == 0


@pytest.mark.parametrize("text,expected", [
    ("12", 12), (" -7 ", -7), ("+3", 3), ("1.5", None), ("1e3", None), ("nan", None), ("NaN", None),
    ("1_000", None), ("21000.0", None), ("n/a", None), ("", None), ("9" * 39, None), ("9" * 38, int("9" * 38)),
])
def test_strict_integer_parsing(spark, text, expected):
    from ledgerlens.functions.numbers import strict_integer
    row = spark.createDataFrame([(text,)], "t string").select(
        strict_integer(F.col("t"), "decimal(38,0)").alias("v")).first()
    assert (None if row["v"] is None else int(row["v"])) == expected


def test_out_of_range_timestamp_has_no_month(spark):
    from ledgerlens.functions.time import month_label
    rows = spark.createDataFrame([(99999999999999999,), (1525065156000,), (None,), (0,)], "ts bigint").select(
        month_label("ts").alias("m")).collect()
    assert [r["m"] for r in rows] == [None, None, None, "01-1970"]


def test_guards_and_projection_as_steps(spark, frames):
    from ledgerlens.operators.validation import filter_field_count, filter_numeric_fields, project_typed_fields
    _, _, _, d = frames
    lines = spark.read.text(str(d / "transactions.csv")).withColumnRenamed("value", "line")
    kept = filter_field_count(lines, 15)
    assert kept.count() == 8  # the header has 15 fields too
    typed = project_typed_fields(kept, "transactions")
    assert filter_numeric_fields(typed, ["value", "block_timestamp"]).count() == 6


def test_series_in_date_order_and_capped_preview(spark, frames):
    from ledgerlens.operators.monthly import series_in_date_order
    from ledgerlens.operators.ordering import limit_rows
    tx = frames[0]
    ordered = series_in_date_order(M.count_per_month(tx)).collect()
    assert [r["month"] for r in ordered] == ["08-2015", "09-2015", "01-2016"]
    preview = limit_rows(tx, 2, ["block_timestamp"]).collect()
    assert [r["hash"] for r in preview] == ["t1", "t2"]
    with pytest.raises(ValueError):
        limit_rows(tx, 2, [])
