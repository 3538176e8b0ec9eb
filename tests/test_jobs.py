"""The standalone job runner and the JSON result sink."""

import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from ledgerlens.plans import jobs
from ledgerlens.sinks import json_pairs, write_json_result


def _root(sf):
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def test_json_pairs_keep_types(spark):
    df = spark.createDataFrame([("01-2016", 5)], "k string, v bigint").withColumn(
        "w", F.lit("84200000000000000000000001").cast("decimal(38,0)"))
    assert json_pairs(df, "k", "v").first()["line"] == '["01-2016",5]'
    assert json.loads(json_pairs(df, "k", "w").first()["line"]) == ["01-2016", 84200000000000000000000001]


def test_write_refuses_existing_path(spark, tmp_path):
    df = spark.createDataFrame([("a", 1)], "k string, v bigint")
    path = write_json_result(df, str(tmp_path), "job", "name", "k", "v", stamp="20200101T000000Z")
    assert path.endswith("/job/20200101T000000Z/name")
    with pytest.raises(Exception):
        write_json_result(df, str(tmp_path), "job", "name", "k", "v", stamp="20200101T000000Z")


def test_job_writes_json_lines(spark, tmp_path):
    paths = jobs.run(spark, "top_contracts_by_value", _root("sf0.01"), str(tmp_path))
    lines = [json.loads(x) for p in glob.glob(paths[0] + "/part-*") for x in open(p)]
    assert len(lines) == 10 and all(isinstance(v, int) for _, v in lines)


@pytest.mark.parametrize("header", [True, False])
def test_jobs_read_csv(spark, tmp_path, header):
    """The same answers from CSV files, with and without a header line."""
    from ledgerlens.sources.tables import FORMAT, HEADER, transactions
    root = str(tmp_path / "csv")
    for table in ("ledger_txs", "ledger_contracts"):
        rows = spark.read.parquet(f"{_root('odd')}/{table}.parquet")
        rows = rows.withColumn("function_sighashes", F.lit("")) if "function_sighashes" in rows.columns else rows
        rows.write.option("header", header).option("emptyValue", "").csv(f"{root}/{table}.csv")
    args = ["--input", root, "--output", str(tmp_path / "out"), "--format", "csv"] + ["--no-header"] * (not header)
    some = transactions(spark, _root("odd")).where("to_address <> ''").first()["to_address"]
    expected = transactions(spark, _root("odd")).where(F.col("to_address") == some).count()
    try:
        assert jobs.main(["top_contracts_by_value", *args]) == 0
        assert jobs.main(["filter_address_list", "--address", some, *args]) == 0
    finally:
        spark.conf.unset(FORMAT)
        spark.conf.unset(HEADER)
    lines = [json.loads(x) for p in glob.glob(f"{tmp_path}/out/top_contracts_by_value/*/*/part-*") for x in open(p)]
    want = jobs.find_question("top_contracts_by_value")(spark, _root("odd")).collect()
    assert dict(lines) == {r["address"]: int(r["total_value"]) for r in want}
    assert spark.read.parquet(glob.glob(f"{tmp_path}/out/filter_address_list/*/result")[0]).count() == expected


def test_command_line_job(spark, tmp_path):
    assert jobs.main(["monthly_tx_counts", "--input", _root("odd"), "--output", str(tmp_path)]) == 0
    written = glob.glob(str(tmp_path / "monthly_tx_counts" / "*" / "monthly_tx_counts" / "part-*"))
    lines = [json.loads(x) for p in written for x in open(p)]
    expected = {r["month"]: r["tx_count"] for r in
                jobs.find_question("monthly_tx_counts")(spark, _root("odd")).collect()}
    assert dict(lines) == expected


def test_command_line_stream(spark, tmp_path):
    from ledgerlens.streaming import run
    from ledgerlens.streaming.deliveries import load_summary
    landing = str(tmp_path / "landing")
    spark.read.parquet(f"{_root('odd')}/export_lines.parquet").write.parquet(landing)
    args = ["load_deliveries", "--source", landing, "--out", str(tmp_path / "out"),
            "--checkpoint", str(tmp_path / "ck")]
    assert run.main(args) == 0
    assert run.main(args) == 0  # a second run with nothing new changes nothing
    kinds = {r["kind"]: r["loaded_rows"] for r in load_summary(spark, str(tmp_path / "out")).collect()}
    assert set(kinds) == {"transactions", "blocks", "contracts"} and kinds["transactions"] > 0


def test_package_imports_from_a_zip(tmp_path):
    """What spark-submit --py-files ships: every module must import from the zip alone."""
    import pathlib
    import subprocess
    import sys
    import zipfile
    import ledgerlens
    root = pathlib.Path(ledgerlens.__file__).parent.parent
    archive = tmp_path / "ledgerlens.zip"
    modules = []
    with zipfile.ZipFile(archive, "w") as z:
        for p in (root / "ledgerlens").rglob("*.py"):
            rel = p.relative_to(root)
            z.write(p, rel)
            modules.append(".".join(rel.with_suffix("").parts).removesuffix(".__init__"))
    code = "import importlib\n" + "".join(f"importlib.import_module({m!r})\n" for m in sorted(modules))
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    env["PYTHONPATH"] = str(archive)
    done = subprocess.run([sys.executable, "-c", code], cwd=tmp_path, env=env, capture_output=True, text=True)
    assert done.returncode == 0, done.stderr[-2000:]


def test_command_line_stream_with_rocksdb_state(spark, tmp_path):
    from ledgerlens.operators.recipients import value_by_recipient
    from ledgerlens.sources.tables import transactions
    from ledgerlens.streaming import aggregates, run
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key, None)
    landing = str(tmp_path / "landing")
    transactions(spark, _root("odd")).repartition(3).write.parquet(landing)
    try:
        assert run.main(["value_by_recipient", "--rocksdb-state", "--source", landing, "--out",
                         str(tmp_path / "out"), "--checkpoint", str(tmp_path / "ck"),
                         "--files-per-batch", "1"]) == 0
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)
    got = sorted(map(tuple, aggregates.current_value_by_recipient(spark, str(tmp_path / "out")).collect()), key=repr)
    want = sorted(map(tuple, value_by_recipient(transactions(spark, _root("odd"))).collect()), key=repr)
    assert got == want
    assert any(name.endswith(".zip") for name in os.listdir(tmp_path / "ck" / "state" / "0" / "0"))
