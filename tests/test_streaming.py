"""Streaming jobs: restarts neither lose nor double rows, and late or
repeated log rows do not change the per-epoch metrics."""

import datetime
import os

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from skora.functions.png import encode_png
from skora.streaming import ingest, monitor
from skora.tables import SCHEMAS

T0 = datetime.datetime(2024, 3, 1, tzinfo=datetime.timezone.utc)


def store_rows(start, n, broken=()):
    """Made-up image files under a made-up store root."""
    rows = []
    for i in range(start, start + n):
        img = np.full((3 + i % 4, 5, 3), i % 256, np.uint8)
        blob = b"" if i in broken else encode_png(img)
        rows.append((f"file:/store/train/c{i % 3}/{i}.png", None, len(blob), bytearray(blob)))
    return rows


def land(folder, name, columns):
    """Write one Parquet file into the landing folder, as an uploader would."""
    os.makedirs(folder, exist_ok=True)
    pq.write_table(pa.table(columns), os.path.join(folder, name))


def write_files(folder, name, rows):
    land(folder, name, {
        "path": pa.array([r[0] for r in rows], pa.string()),
        "modification_time": pa.array([T0] * len(rows), pa.timestamp("us", tz="UTC")),
        "length": pa.array([r[2] for r in rows], pa.int64()),
        "content": pa.array([bytes(r[3]) for r in rows], pa.binary())})


def ingest_now(spark, landing, listed, out):
    query = ingest.ingest_images(ingest.file_stream(spark, landing), listed, out)
    query.awaitTermination()
    return ingest.read_ingested(spark, out)


def manifest(spark, ids):
    rows = [(i, f"c{i % 3}", f"c{i % 3}/{i}.png", i % 3, None, None) for i in ids]
    return spark.createDataFrame(rows, SCHEMAS["sketch_train"])


def test_image_ingest_survives_a_restart(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    listed = manifest(spark, range(0, 30))
    write_files(landing, "a.parquet", store_rows(0, 12, broken={3}))
    first = ingest_now(spark, landing, listed, out)
    assert sorted(r.sample_id for r in first.collect()) == [i for i in range(12) if i != 3]
    again = ingest_now(spark, landing, listed, out)
    assert again.count() == 11
    write_files(landing, "b.parquet", store_rows(12, 6) + store_rows(0, 2))
    after = ingest_now(spark, landing, listed, out)
    ids = [r.sample_id for r in after.collect()]
    assert sorted(ids) == [i for i in range(18) if i != 3]
    quarantine = spark.read.parquet(os.path.join(out, "quarantine")).collect()
    assert [r.reason for r in quarantine] == ["undecodable"]


STEP_ROWS = [
    ("r", 0, 0, 0, 64, 0.1, 1.0, 0.5, None, None, None),
    ("r", 0, 0, 1, 32, 0.1, 4.0, 0.8, 2.0, 0.7, 0.6),
    ("r", 0, 1, 2, 64, 0.05, 0.5, 0.9, 1.5, 0.8, 0.7),
]


def write_steps(folder, name, rows):
    schema = pa.schema([(f.name, {"string": pa.string(), "int": pa.int32(), "bigint": pa.int64(),
                                  "double": pa.float64(), "timestamp": pa.timestamp("us", tz="UTC")}
                         [f.dataType.simpleString()]) for f in SCHEMAS["run_steps"].fields])
    stamped = [(*r, T0 + datetime.timedelta(minutes=int(r[3]))) for r in rows]
    land(folder, name, {f.name: pa.array([r[i] for r in stamped], f.type) for i, f in enumerate(schema)})


def monitor_now(spark, landing, out, repeats_within=None):
    monitor.monitor_runs(monitor.step_stream(spark, landing), out, repeats_within=repeats_within).awaitTermination()
    return {r.epoch: r for r in monitor.read_metrics(spark, out).collect()}


@pytest.mark.parametrize("repeats_within", [None, "2 hours"])
def test_run_monitor_tolerates_late_and_repeated_rows(spark, tmp_path, repeats_within):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    write_steps(landing, "a.parquet", [STEP_ROWS[0], STEP_ROWS[2]])
    first = monitor_now(spark, landing, out, repeats_within)
    assert first[0].steps == 1
    # the late step of epoch 0 arrives with a copy of an earlier row
    write_steps(landing, "b.parquet", [STEP_ROWS[1], STEP_ROWS[0]])
    second = monitor_now(spark, landing, out, repeats_within)
    assert second[0].steps == 2 and second[0].rows == 96
    assert second[0].train_loss == pytest.approx((64 * 1.0 + 32 * 4.0) / 96)
    assert second[1].steps == 1 and second[0].val_acc == 0.7


def test_image_folder_source_and_file_stream(spark, tmp_path):
    """Real image files in class folders, read by the batch source and by a
    binaryFile stream landing in a folder."""
    from skora.operators import images as ops
    from skora.sources.image_store import read_image_folder

    store = tmp_path / "store" / "train"
    for i in range(6):
        folder = store / f"c{i % 3}"
        folder.mkdir(parents=True, exist_ok=True)
        (folder / f"{i}.png").write_bytes(encode_png(np.full((4, 3 + i, 3), 10 * i, np.uint8)))
    (store / "c0" / "notes.db").write_bytes(b"made-up junk")
    listed = read_image_folder(spark, str(tmp_path / "store"))
    assert listed.count() == 6
    decoded = {r.path.rsplit("/", 1)[-1]: r for r in ops.decode(listed).collect()}
    assert decoded["5.png"].width == 8 and decoded["5.png"].data[:3] == bytes([50, 50, 50])

    out = str(tmp_path / "out")
    listed_manifest = manifest(spark, range(0, 6))
    query = ingest.ingest_images(ingest.file_stream(spark, str(tmp_path / "store"), glob="*.png",
                                                    fmt="binaryFile", recursive=True),
                                 listed_manifest, out)
    query.awaitTermination()
    assert sorted(r.sample_id for r in ingest.read_ingested(spark, out).collect()) == list(range(6))


def test_ingested_images_are_compared_without_their_pixels(spark, tmp_path):
    fields = "sample_id long, target int, path string, modification_time timestamp, height int, width int, channels int, data binary"
    for batch, rows in enumerate([[(1, "old", 1), (2, "only", 1)], [(1, "new", 2)]]):
        spark.createDataFrame([(i, 0, "p", datetime.datetime(2024, 1, day), 1, 1, 3, text.encode()) for i, text, day in rows], fields) \
            .write.parquet(f"{tmp_path}/images/batch={batch}")
    found = ingest.read_ingested(spark, str(tmp_path))
    assert {r.sample_id: bytes(r.data) for r in found.collect()} == {1: b"new", 2: b"only"} and found.count() == 2
    below_window = found._jdf.queryExecution().optimizedPlan().toString().split("Window [")[1]
    assert " data#" not in next(line for line in below_window.splitlines() if "Project [" in line)
