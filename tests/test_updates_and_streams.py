"""Latest-wins state from change observations, in batch and as restartable streams.

The observations below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from conftest import data_root
from linkfuse.operators.updates import apply_updates, lateness
from linkfuse.plans.updates import fuse_state
from linkfuse.streaming import files_stream, tables, updates_stream
from linkfuse.streaming.running import LEAST_STATE_PARTS
from linkfuse.sources.feed_files import ingest_files

T0 = dt.datetime(2026, 3, 1, 10, 0, 0)


def at(hours: float) -> dt.datetime:
    return T0 + dt.timedelta(hours=hours)


# (update_id, source, domain, action, observed, received, name, category, phone, country, region)
UPDATES = [
    (1, "F", "a.com", "upsert", at(0), at(0.1), "Acme", "Bar", "555", "ca", "on"),
    (2, "F", "a.com", "upsert", at(2), at(2.1), "Acme Two", "Bar", "555", "ca", "on"),
    # Late and older: must not overwrite update 2.
    (3, "F", "a.com", "upsert", at(1), at(30), "Acme Old", None, None, None, None),
    # Late but newer: wins although it arrives last.
    (4, "G", "a.com", "upsert", at(1), at(0.5), "Acme G", "Cafe", "555", "ca", "on"),
    (5, "G", "a.com", "upsert", at(3), at(40), "Acme G New", "Cafe", "555", "ca", "qc"),
    # Delete wins; an older upsert that arrives later keeps it deleted.
    (6, "W", "b.com", "upsert", at(0), at(0.2), "Beta", None, None, None, None),
    (7, "W", "b.com", "delete", at(5), at(5.1), None, None, None, None, None),
    (8, "W", "b.com", "upsert", at(4), at(50), "Beta Late", None, None, None, None),
    # Same event time: the larger id wins; update 10 is delivered twice.
    (9, "G", "c.com", "upsert", at(6), at(6.1), "Gamma 9", None, None, None, None),
    (10, "G", "c.com", "upsert", at(6), at(6.2), "Gamma 10", None, None, None, None),
    (10, "G", "c.com", "upsert", at(6), at(6.2), "Gamma 10", None, None, None, None),
    # Invalid key: ignored.
    (11, "F", "Bad Domain", "upsert", at(1), at(1.1), "Bad", None, None, None, None),
]

SCHEMA = updates_stream.UPDATES_SCHEMA

EXPECTED_STATE = {
    ("F", "a.com"): ("Acme Two", 2),
    ("G", "a.com"): ("Acme G New", 5),
    ("G", "c.com"): ("Gamma 10", 10),
}


def updates_df(spark):
    return spark.createDataFrame(UPDATES, SCHEMA)


def state_map(df):
    return {(r["source"], r["domain"]): (r["name"], r["update_id"]) for r in df.collect()}


def test_apply_updates_latest_wins(spark):
    assert state_map(apply_updates(updates_df(spark))) == EXPECTED_STATE


def test_lateness(spark):
    got = {(r["source"], str(r["day"])): r for r in lateness(updates_df(spark)).collect()}
    w = got[("W", "2026-03-01")]
    assert (w["updates"], w["late_updates"]) == (3, 1)
    assert abs(w["max_delay_seconds"] - 46 * 3600) < 1e-6
    assert got[("G", "2026-03-01")]["updates"] == 4


def land(spark, rows, landing, pieces):
    """Append the rows to the landing folder in ``pieces`` writes, by arrival time."""
    rows = sorted(rows, key=lambda r: r[5])
    size = -(-len(rows) // pieces)
    for i in range(0, len(rows), size):
        spark.createDataFrame(rows[i:i + size], SCHEMA).coalesce(1).write.mode("append").parquet(landing)


def test_state_stream_resumes_after_stop(spark, scratch):
    base = scratch / f"state-{uuid.uuid4().hex}"
    landing, root, ck = str(base / "landing"), str(base / "state"), str(base / "ck")
    rows = sorted(UPDATES, key=lambda r: r[5])
    land(spark, rows[:7], landing, 2)
    updates_stream.run_source_state_stream(spark, landing, root, ck, files_per_batch=1)
    assert updates_stream.read_state(spark, root).count() > 0
    land(spark, rows[7:], landing, 2)
    updates_stream.run_source_state_stream(spark, landing, root, ck, files_per_batch=1)
    final = updates_stream.read_state(spark, root)
    assert state_map(final) == EXPECTED_STATE
    assert sorted(map(tuple, final.collect())) == sorted(map(tuple, apply_updates(updates_df(spark)).collect()))


def test_golden_stream_matches_batch_fusion(spark, scratch):
    base = scratch / f"golden-{uuid.uuid4().hex}"
    landing = str(base / "landing")
    land(spark, UPDATES, landing, 4)
    updates_stream.run_golden_stream(
        spark, landing, str(base / "golden"), str(base / "ck"), files_per_batch=1
    )
    got = updates_stream.read_golden(spark, str(base / "golden"))
    expected = fuse_state(apply_updates(updates_df(spark)))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))
    assert "b.com" not in {r["domain"] for r in got.collect()}


def test_volume_stream_counts_each_observation_once(spark, scratch):
    base = scratch / f"volume-{uuid.uuid4().hex}"
    landing = str(base / "landing")
    land(spark, UPDATES, landing, 3)
    updates_stream.run_volume_stream(spark, landing, str(base / "vol"), str(base / "ck"), files_per_batch=1)
    got = {(r["source"], r["window_start"]): r["updates"]
           for r in updates_stream.read_volume(spark, str(base / "vol")).collect()}
    expected = {}
    for uid in {r[0]: r for r in UPDATES}.values():
        hour = uid[4].replace(minute=0, second=0, microsecond=0)
        expected[(uid[1], hour)] = expected.get((uid[1], hour), 0) + 1
    assert got == expected


FILE_SCHEMA = files_stream.FILES_SCHEMA


def test_file_ingest_stream_is_exactly_once(spark, scratch):
    base = scratch / f"files-{uuid.uuid4().hex}"
    landing, table, ck = str(base / "landing"), str(base / "table"), str(base / "ck")
    bodies = [
        (1, "F", "f1.csv", at(0), "domain,name\na.com,Acme\nb.com,Beta\n"),
        (2, "G", "g1.csv", at(1), "name,domain\nAcme,a.com\n"),
        (3, "W", "w1.csv", at(2), "root_domain;legal_name\na.com;Acme Ltd\n"),
    ]
    spark.createDataFrame(bodies[:2], FILE_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    files_stream.run_ingest_stream(spark, landing, table, ck, files_per_batch=1)
    spark.createDataFrame(bodies[1:], FILE_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    files_stream.run_ingest_stream(spark, landing, table, ck, files_per_batch=1)
    log = {r["file_id"]: r["records"] for r in files_stream.read_file_log(spark, table).collect()}
    assert log == {1: 2, 2: 1, 3: 1}
    appended = files_stream.read_feed_tables(spark, table)
    all_files = spark.createDataFrame(bodies, FILE_SCHEMA)
    for code in ("F", "G", "W"):
        got = sorted(map(tuple, appended[code].collect()))
        assert got == sorted(map(tuple, ingest_files(all_files, code).collect()))


def test_fuse_files_stream_matches_batch(spark, scratch):
    from linkfuse.plans.files import fuse_files

    base = scratch / f"fusefiles-{uuid.uuid4().hex}"
    landing = str(base / "landing")
    bodies = [
        (1, "F", "f1.csv", at(0), "domain,name,phone\na.com,Acme,555\nb.com,Beta,\n"),
        (2, "G", "g1.csv", at(1), "name,domain,phone\nAcme,a.com,555\nP1,p.com,\n"),
        (3, "G", "g2.csv", at(2), "name,domain\nP2,p.com\n"),
    ]
    for b in bodies:
        spark.createDataFrame([b], FILE_SCHEMA).write.mode("append").parquet(landing)
    files_stream.run_fuse_files_stream(
        spark, landing, str(base / "tables"), str(base / "golden"), str(base / "ck"), files_per_batch=1
    )
    got = updates_stream.read_golden(spark, str(base / "golden"))
    expected = fuse_files(spark.createDataFrame(bodies, FILE_SCHEMA))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))
    assert got.where(F.col("domain") == "p.com").count() == 2


def test_appended_observations_keep_deletes(spark, scratch):
    root = str(scratch / f"table-{uuid.uuid4().hex}")
    rows = sorted(UPDATES, key=lambda r: r[5])
    for part in (rows[:8], rows[8:], rows[:8]):  # the first ones again, as after a stop
        updates_stream.append_observations(spark.createDataFrame(part, SCHEMA), root)
    live = updates_stream.read_state(spark, root)
    assert state_map(live) == EXPECTED_STATE
    assert sorted(map(tuple, live.collect())) == sorted(map(tuple, apply_updates(updates_df(spark)).collect()))


def test_hourly_volume_counts_rows_in_any_order_of_files(spark, scratch):
    updates = spark.read.parquet(str(data_root() / "sf0.001" / "feed_updates.parquet"))
    base = scratch / "volume-in-any-order"
    for part in (3, 0, 5, 2, 1, 4):  # not in order of arrival
        rows = updates.where(F.quarter("received_at") * 2 + F.pmod(F.month("received_at"), F.lit(2)) - 2 == part)
        rows.repartition(3).write.mode("append").parquet(str(base / "landing"))
    for _ in range(2):  # the second run finds nothing new
        updates_stream.run_volume_stream(spark, str(base / "landing"), str(base / "volume"), str(base / "checkpoint"), files_per_batch=2)
        got = updates_stream.read_volume(spark, str(base / "volume"))
        expected = updates.groupBy("source", F.date_trunc("hour", "observed_at")).agg(F.count_distinct("update_id"))
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_current_rows_are_those_of_the_latest_attempt(spark, scratch):
    root = str(scratch / "current-rows")
    schema = spark.createDataFrame([], "domain string, n int").schema
    write = lambda rows, touched, batch: tables.append_current(
        spark.createDataFrame(rows, schema), spark.createDataFrame([(t,) for t in touched], "domain string"), "domain", root, batch
    )
    assert tables.read_current(spark, root, "domain", schema).count() == 0
    write([("a", 1), ("b", 2), ("b", 3)], "ab", 0)
    write([("b", 4)], "bc", 1)
    write([("b", 5), ("b", 5)], "bc", 1)  # redone
    write([], "a", 2)
    assert sorted(map(tuple, tables.read_current(spark, root, "domain", schema).collect())) == [("b", 5), ("b", 5)]


def test_streams_stopped_after_a_write_resume_without_loss_or_repeats(spark, scratch, monkeypatch):
    updates = spark.read.parquet(str(data_root() / "sf0.001" / "feed_updates.parquet"))
    base = scratch / "stopped-after-a-write"
    landing = str(base / "landing")
    for part in range(3):
        updates.where(F.pmod("update_id", F.lit(3)) == part).coalesce(1).write.mode("append").parquet(landing)
    write = DataFrameWriter.parquet

    def run(job, name):
        root, checkpoint, calls = str(base / name / "table"), str(base / name / "checkpoint"), []

        def stop_once(self, path, *args, **options):
            write(self, path, *args, **options)
            if path == root and (calls.append(path) or len(calls) == 2):
                raise RuntimeError("stopped for the test")  # after the rows are written, before the batch is done

        monkeypatch.setattr(DataFrameWriter, "parquet", stop_once)
        with pytest.raises(Exception, match="stopped for the test"):
            job(spark, landing, root, checkpoint, files_per_batch=1)
        job(spark, landing, root, checkpoint, files_per_batch=1)
        return root

    state = updates_stream.read_state(spark, run(updates_stream.run_source_state_stream, "state"))
    assert sorted(map(tuple, state.collect())) == sorted(map(tuple, apply_updates(updates).collect()))
    found = updates_stream.read_validity(spark, run(updates_stream.run_validity_stream, "validity"))
    expected = updates_stream.key_validity(updates.dropDuplicates(["update_id"]))
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, expected.collect()))
    golden = updates_stream.read_golden(spark, run(updates_stream.run_golden_stream, "golden"))
    assert sorted(map(tuple, golden.collect())) == sorted(map(tuple, fuse_state(apply_updates(updates)).collect()))


@pytest.mark.parametrize("job", ["volume", "validity", "golden", "ingest"])
def test_state_is_split_by_cores_not_by_shuffle_partitions(spark, scratch, job):
    base = scratch / f"state-parts-{job}"
    landing, root, checkpoint = (str(base / name) for name in ("landing", "table", "checkpoint"))
    if job == "ingest":
        spark.createDataFrame([(1, "F", "f1.csv", at(0), "domain,name\na.com,Acme\n")], FILE_SCHEMA).write.parquet(landing)
        run = files_stream.run_ingest_stream
    else:
        updates_df(spark).write.parquet(landing)
        run = getattr(updates_stream, f"run_{job}_stream")
    cores, before = spark.sparkContext.defaultParallelism, spark.conf.get("spark.sql.shuffle.partitions")
    many = str(max(LEAST_STATE_PARTS, cores) + 5)
    spark.conf.set("spark.sql.shuffle.partitions", many)
    try:
        run(spark, landing, root, checkpoint)
        assert spark.conf.get("spark.sql.shuffle.partitions") == many
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    parts = [p for p in (base / "checkpoint" / "state" / "0").iterdir() if p.name.isdigit()]
    assert len(parts) == max(LEAST_STATE_PARTS, cores)
