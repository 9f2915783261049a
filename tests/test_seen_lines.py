"""Lines that a stream delivers again, and how little it takes to remember them."""

import os
import random

import numpy as np

from trigrove.streaming import seen_lines


def test_ranges_remember_every_number():
    rng = random.Random(8)
    first = last = np.zeros(0, np.int64)
    seen = set()
    for _ in range(60):
        start = rng.randint(1, 300)
        numbers = np.array([rng.randint(start, start + 20) for _ in range(rng.randint(1, 30))])
        new = seen_lines.unseen(numbers, first, last)
        assert set(numbers[new]) == set(numbers) - seen and new.sum() == len(set(numbers) - seen)
        if new.any():
            first, last = seen_lines.with_numbers(numbers[new], first, last)
        seen |= set(numbers.tolist())
        held = [n for a, z in zip(first, last) for n in range(a, z + 1)]
        assert held == sorted(seen)
        assert len(first) == sum(n - 1 not in seen for n in seen)  # one range for each stretch without a gap


def test_a_stream_passes_each_line_once(spark, tmp_path, monkeypatch):
    landing, out = str(tmp_path / "landing"), []
    lines = [("s", n, f"line {n}") for n in range(1, 2001)] + [("t", n, "other") for n in (1, 2**21, 5)]
    rng = random.Random(1)
    batches = [lines[:1200], lines[1300:], lines[1100:1400] * 2, rng.sample(lines, 500)]
    os.makedirs(landing)

    def start():
        stream = spark.readStream.schema("shard string, line_no bigint, line string").parquet(landing)
        return (seen_lines.new_lines(stream).writeStream.option("checkpointLocation", str(tmp_path / "ckpt"))
                .foreachBatch(lambda df, _: out.extend(map(tuple, df.collect()))).start())

    for batch in batches:  # the stream restarts for each
        spark.createDataFrame(batch, "shard string, line_no bigint, line string").write.mode("append").parquet(landing)
        query = start()
        query.processAllAvailable()
        query.stop()
    assert sorted(out) == sorted(lines)


def test_counts_of_new_lines_leave_out_repeats(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), []
    schema = "shard string, line_no bigint, malformed boolean"
    lines = [("s", n, n % 10 == 0) for n in range(1, 101)] + [("t", 2**21, True), ("t", 1, False)]
    for batch in (lines[:60], lines[40:] + lines[90:], lines):
        spark.createDataFrame(batch, schema).write.mode("append").parquet(landing)
        query = (seen_lines.new_line_counts(spark.readStream.schema(schema).parquet(landing)).writeStream
                 .option("checkpointLocation", str(tmp_path / "ckpt"))
                 .foreachBatch(lambda df, _: out.extend(map(tuple, df.collect()))).start())
        query.processAllAvailable()
        query.stop()
    assert [sum(r[i] for r in out if r[0] == "s") for i in (1, 2)] == [100, 10]
    assert sorted(r for r in out if r[0] == "t") == [("t", 1, 0), ("t", 1, 1)]
