"""Sources and sinks: line folders (batch and stream), labelled outputs and
the ordered replay of a table as a stream."""

import os
import tempfile

from pyspark.sql import functions as F

from eventide.sources import replay
from eventide.sources.lines import read_lines
from eventide.sources.sinks import label_outputs, write_labelled
from eventide.sources.tables import MEASUREMENTS


def _write(folder, name, data: bytes):
    with open(os.path.join(folder, name), "wb") as f:
        f.write(data)


def test_read_lines_batch_and_stream(spark):
    folder = tempfile.mkdtemp(prefix="lines-")
    # Invented log text with CR LF endings, a blank line and no final newline.
    _write(folder, "a-001.txt", b"one\r\n\r\ntwo\n")
    _write(folder, "a-002.txt", b"three\nfour")
    _write(folder, "a-003.txt", b"")
    want = [("a-001.txt", 1, "one"), ("a-001.txt", 2, ""), ("a-001.txt", 3, "two"),
            ("a-002.txt", 1, "three"), ("a-002.txt", 2, "four")]
    got = sorted((r.file, r.line_no, r.line) for r in read_lines(spark, folder).collect())
    assert got == want
    out = tempfile.mkdtemp(prefix="lines-out-")
    stream = read_lines(spark, folder, streaming=True, max_files_per_trigger=1)
    replay.run_available(stream.writeStream.format("parquet").option("path", f"{out}/t")
                         .option("checkpointLocation", f"{out}/c"))
    got = sorted((r.file, r.line_no, r.line) for r in spark.read.parquet(f"{out}/t").collect())
    assert got == want


def test_labelled_outputs_round_trip(spark):
    a = spark.createDataFrame([(1, "x")], "seq long, output string")
    b = spark.createDataFrame([(2, "y"), (3, "z")], "seq long, output string")
    both = label_outputs({"matched": a, "rejected": b})
    back = write_labelled(both, "label", f"{tempfile.mkdtemp(prefix='labels-')}/out")
    assert sorted((r.label, r.seq, r.output) for r in back.collect()) == [
        ("matched", 1, "x"), ("rejected", 2, "y"), ("rejected", 3, "z")]


def test_replay_offers_chunks_in_order(spark):
    rows = [(s, s % 3, s, None) for s in range(1, 301)] + [(7, 1, 7, None)]  # one copy
    df = spark.createDataFrame(rows, "seq long, key long, value long, clock timestamp")
    folder = tempfile.mkdtemp(prefix="replay-")
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce, "false")  # so that few rows still make several files
    try:
        chunks = replay.stage({"measurements": df.repartition(3)}, folder, batches=5)
    finally:
        spark.conf.unset(coalesce)
    seen, files = [], []

    def record(batch, batch_id):
        seen.append((batch_id, [r.seq for r in batch.select("seq").collect()]))
        files.append(batch.select(F.input_file_name()).distinct().count())

    replay.replay(spark, folder, ["measurements"], chunks, lambda: (
        replay.replay_stream(spark, folder, "measurements", MEASUREMENTS).writeStream.foreachBatch(record)
        .option("checkpointLocation", f"{folder}/ckpt")))
    assert max(files) > 1
    batches = [sorted(s) for _, s in sorted(seen) if s]
    assert len(batches) >= 5
    flat = [s for b in batches for s in b]
    assert flat == list(range(1, 301))
    for earlier, later in zip(batches, batches[1:]):
        assert max(earlier) < min(later)


def test_files_of_several_blocks_keep_their_line_numbers(spark, tmp_path):
    texts = {"a.log": "".join(f"line {i}{' ' * (i % 50)}\r\n" for i in range(4000)), "b.log": "\n\nx\ry\n\nlast", "c.log": "", "d.log": "\n"}
    for name, text in texts.items():
        (tmp_path / name).write_bytes(text.encode())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", 5000)
    try:
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 10
        got = {}
        for r in read_lines(spark, str(tmp_path)).orderBy("file", "line_no").collect():
            got.setdefault(r["file"], []).append((r["line_no"], r["line"]))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    lines = {"a.log": [f"line {i}{' ' * (i % 50)}" for i in range(4000)], "b.log": ["", "", "x\ry", "", "last"], "d.log": [""]}
    assert got == {name: list(enumerate(want, 1)) for name, want in lines.items()}
