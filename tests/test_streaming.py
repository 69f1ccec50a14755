import datetime as dt
import os
import tempfile

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from strata.plans import logons as lg
from strata.sources import SCHEMAS
from strata.streaming.changelog import stream_folder
from tests.conftest import assert_same_rows, normalise

T0 = dt.datetime(2011, 8, 10, 9, 0, 0)


def _flow(minute, src, dst, label="flow=Background", nbytes=100, pkts=2, sport="1000"):
    return {"start_time": T0 + dt.timedelta(minutes=minute), "dur": 1.0, "proto": "tcp",
            "src_addr": src, "sport": sport, "dir": "->", "dst_addr": dst, "dport": "80",
            "state": "S_", "tot_pkts": pkts, "tot_bytes": nbytes, "src_bytes": nbytes // 2,
            "label": label}


def _write(folder, name, rows, schema):
    table = pa.Table.from_pylist(rows, schema=schema)
    pq.write_table(table, os.path.join(folder, name))


FLOW_ARROW = pa.schema([("start_time", pa.timestamp("us")), ("dur", pa.float64()), ("proto", pa.string()),
                        ("src_addr", pa.string()), ("sport", pa.string()), ("dir", pa.string()),
                        ("dst_addr", pa.string()), ("dport", pa.string()), ("state", pa.string()),
                        ("tot_pkts", pa.int64()), ("tot_bytes", pa.int64()), ("src_bytes", pa.int64()),
                        ("label", pa.string())])

LOGON_ARROW = pa.schema([(f.name, pa.int64() if f.name in ("event_time", "event_id") else
                          pa.float64() if f.name == "logon_type" else pa.string())
                         for f in SCHEMAS["logons"].fields])


def _brute_flows(rows):
    df = pd.DataFrame(rows).drop_duplicates()
    df["window"] = df["start_time"].dt.floor("5min")
    df["bot"] = df["label"].fillna("").str.contains("Botnet").astype(int)
    g = df.groupby(["src_addr", "window"])
    out = pd.DataFrame({"flows": g.size(), "bytes": g["tot_bytes"].sum(), "packets": g["tot_pkts"].sum(),
                        "bot_flows": g["bot"].sum(), "peers": g["dst_addr"].nunique()}).reset_index()
    return normalise([(r.src_addr, r.window.to_pydatetime(), r.flows, r.bytes, r.packets, r.bot_flows, r.peers)
                      for r in out.itertuples()])


def _got(df, cols):
    return normalise([tuple(r) for r in df.select(*cols).collect()])


def _logon(t, user, event_id, host="DC1"):
    row = {f.name: None for f in SCHEMAS["logons"].fields}
    row.update({"event_time": t, "event_id": event_id, "log_host": host, "user_name": user, "logon_id": "0x1"})
    return row


def _brute_logons(rows):
    df = pd.DataFrame(rows).drop_duplicates()
    df["user"] = df["user_name"].str.lower()
    df["hour"] = df["event_time"] // 3600
    df["ok"] = (df["event_id"] == 4624).astype(int)
    df["bad"] = (df["event_id"] == 4625).astype(int)
    g = df.groupby(["user", "hour"])
    out = pd.DataFrame({"events": g.size(), "logons": g["ok"].sum(), "failures": g["bad"].sum(),
                        "hosts": g["log_host"].nunique()}).reset_index()
    return normalise([(r.user, r.hour, r.events, r.logons, r.failures, r.hosts) for r in out.itertuples()])


def test_logon_stream_restarts_count_once(spark):
    base = tempfile.mkdtemp(prefix="logon-stream-")
    src, out, ckpt = f"{base}/src", f"{base}/out", f"{base}/ckpt"
    os.makedirs(src)
    h = 3600 * 400_000
    first = [_logon(h + 5, "Alice", 4624), _logon(h + 5, "Alice", 4624), _logon(h + 70, "ALICE", 4625, "DC2"),
             _logon(h + 3700, "bob", 4624), _logon(h + 7300, "svc$", 4634), _logon(h + 7400, "svc$", 4624)]
    # Later file: one repeat, events up to five hours late, and a new hour.
    second = [_logon(h + 3700, "bob", 4624), _logon(h + 100, "alice", 4625, "DC3"), _logon(h + 11000, "bob", 4625),
              _logon(h + 3800, "Bob", 4624, "DC2")]
    cols = [f.name for f in lg.HOURLY_SCHEMA.fields]

    _write(src, "part-0.parquet", first, LOGON_ARROW)
    lg.run_hourly_user_stream(stream_folder(spark, src, SCHEMAS["logons"], 1), out, ckpt)
    assert _got(lg.hourly_user_result(spark, out), cols) == _brute_logons(first)

    _write(src, "part-1.parquet", second, LOGON_ARROW)
    lg.run_hourly_user_stream(stream_folder(spark, src, SCHEMAS["logons"], 1), out, ckpt)
    lg.run_hourly_user_stream(stream_folder(spark, src, SCHEMAS["logons"], 1), out, ckpt)
    assert _got(lg.hourly_user_result(spark, out), cols) == _brute_logons(first + second)


def test_changelog_of_one_batch_is_read_without_a_shuffle(spark, tmp_path):
    """Later batches replace the rows of their keys, also of a missing user."""
    from strata.streaming import latest_rows
    out, cols = str(tmp_path), [f.name for f in lg.HOURLY_SCHEMA.fields]
    assert latest_rows(spark, f"{out}/none", lg.HOURLY_SCHEMA, lg.HOURLY_KEYS).collect() == []
    first = [("a", 1, 2, 1, 1, 1), ("b", 1, 5, 5, 0, 2), (None, 1, 1, 0, 0, 1)]
    spark.createDataFrame(first, lg.HOURLY_SCHEMA).repartition(3).write.parquet(f"{out}/batch=0")
    one = latest_rows(spark, out, lg.HOURLY_SCHEMA, lg.HOURLY_KEYS)
    assert "Aggregate" not in one._jdf.queryExecution().optimizedPlan().toString()
    assert one.columns == cols and _got(one, cols) == normalise(first)

    second = [("a", 1, 3, 2, 1, 1), (None, 1, 4, 0, 2, 1)]
    spark.createDataFrame(second, lg.HOURLY_SCHEMA).write.parquet(f"{out}/batch=1")
    assert _got(latest_rows(spark, out, lg.HOURLY_SCHEMA, lg.HOURLY_KEYS), cols) == normalise([*second, first[1]])


def test_logon_hourly_stream_whole_table(spark, root):
    assert_same_rows(lg.logon_hourly_stream(spark, root), lg.HOURLY_USERS_SQL, root)


def test_state_of_a_long_table_is_spread_and_kept_on_disk(spark, tmp_path, monkeypatch):
    import glob
    from strata.streaming import changelog
    src, out, ckpt = (str(tmp_path / d) for d in ("src", "out", "ckpt"))
    os.mkdir(src)
    _write(src, "a.parquet", [_logon(i * 60, f"u{i % 7}", 4624) for i in range(300)] * 2, LOGON_ARROW)
    table = spark.read.parquet(src)
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    monkeypatch.setattr(changelog, "STATE_ROWS", 600 // (usual + 3))
    partitions = changelog.state_partitions(table)
    assert partitions >= usual + 3
    lg.run_hourly_user_stream(stream_folder(spark, src, SCHEMAS["logons"]), out, ckpt, partitions=partitions)
    assert sum(r.events for r in lg.hourly_user_result(spark, out).collect()) == 300
    assert len(glob.glob(f"{ckpt}/state/0/[0-9]*")) == partitions and glob.glob(f"{ckpt}/state/0/0/*.zip")
    assert int(spark.conf.get("spark.sql.shuffle.partitions")) == usual
