"""Streaming jobs give the batch answer whatever the batching, restarts and replays."""

import os
import pytest
from pyspark.sql import functions as F
from ledgerlens.operators.monthly import count_per_month
from ledgerlens.operators.recipients import value_by_recipient
from ledgerlens.sources.tables import export_lines, transactions
from ledgerlens.streaming import aggregates, deliveries


def _root(sf):
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _land(df, landing, parts, files_each):
    """Write ``df`` as ``parts`` successive arrivals of ``files_each`` files, yielding after each."""
    cut = F.abs(F.xxhash64(*[F.col(c) for c in df.columns])) % parts
    for k in range(parts):
        df.where(cut == k).repartition(files_each).write.mode("append").parquet(landing)
        yield k


def _replay_last_batch(checkpoint):
    """Forget that the last batch committed, as after a crash between its write and its commit."""
    commits = os.path.join(checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
def test_monthly_counts_survive_restarts_and_replay(spark, tmp_path, sf):
    tx = transactions(spark, _root(sf))
    land, out, ck = str(tmp_path / "land"), str(tmp_path / "out"), str(tmp_path / "ck")
    for _ in _land(tx, land, 3, 3):
        aggregates.stream_monthly_counts(spark, land, out, ck, files_per_batch=2)
    _replay_last_batch(ck)
    aggregates.stream_monthly_counts(spark, land, out, ck, files_per_batch=2)
    assert _rows(aggregates.current_monthly_counts(spark, out)) == _rows(count_per_month(tx))


def test_recipient_totals_survive_restarts(spark, tmp_path):
    tx = transactions(spark, _root("odd"))
    land, out, ck = str(tmp_path / "land"), str(tmp_path / "out"), str(tmp_path / "ck")
    for _ in _land(tx, land, 2, 4):
        aggregates.stream_value_by_recipient(spark, land, out, ck, files_per_batch=3)
    _replay_last_batch(ck)
    aggregates.stream_value_by_recipient(spark, land, out, ck, files_per_batch=3)
    got = aggregates.current_value_by_recipient(spark, out)
    assert _rows(got) == _rows(value_by_recipient(tx))


def _land_deliveries(lines, landing, cuts):
    """Land delivery files in delivery order, in groups split at the given fractions."""
    order = F.concat(F.date_format("delivered_at", "yyyyMMddHHmmssSSSSSS"), F.lit("|"), F.col("file_name"))
    keys = sorted(r[0] for r in lines.select(order).distinct().collect())
    bounds = [keys[int(len(keys) * c)] for c in cuts] + [None]
    lo = None
    for hi in bounds:
        part = lines.withColumn("_o", order)
        if lo is not None:
            part = part.where(F.col("_o") >= lo)
        if hi is not None:
            part = part.where(F.col("_o") < hi)
        part.drop("_o").repartition("file_name").write.mode("append").parquet(landing)
        lo = hi
        yield hi


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
def test_late_lines_match_batch_order(spark, tmp_path, sf):
    lines = export_lines(spark, _root(sf))
    land, out, ck = str(tmp_path / "land"), str(tmp_path / "out"), str(tmp_path / "ck")
    for _ in _land_deliveries(lines, land, [0.5]):
        deliveries.stream_late_transactions(spark, land, out, ck, files_per_batch=None)
    got = deliveries.reported_late_lines(spark, out)
    assert _rows(got) == _rows(deliveries.late_lines(lines))
    assert got.count() > 0 or sf == "odd"
