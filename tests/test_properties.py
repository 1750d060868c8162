"""Totals carried between micro-batches do not depend on where the batches are cut."""

import random

from eventlane.streaming.carried import count_window_writer

CASES = 100


def expected(keys, first_id):
    out, seen = [], {}
    for line_id, key in enumerate(keys, start=first_id):
        seen.setdefault(key, []).append(line_id)
        ids = seen[key]
        k = len(ids)
        if k % 3 == 0:
            out.extend((key, k // 3, i) for i in ids[max(0, k - 5):])
    return out


def test_count_windows_independent_of_batch_cuts(spark, tmp_path):
    """Each case has keys of its own, so all run in the same few batches, cut in other places."""
    rng, batches, want = random.Random(5), [[] for _ in range(7)], []
    for case in range(CASES):
        keys = [f"{case}-{rng.choice(['ping', 'a', 'b'])}" for _ in range(rng.randint(0, 40))]
        cuts = [rng.randint(0, 40) for _ in range(rng.randint(0, 6))]
        want += expected(keys, 1000 * case)
        for i, key in enumerate(keys):
            batches[sum(c <= i for c in cuts)].append((key, 1000 * case + i))
    write = count_window_writer(f"{tmp_path}/out", f"{tmp_path}/totals")
    for i, rows in enumerate(batches):
        write(spark.createDataFrame(rows, "line string, line_id long"), i)
    got = spark.read.parquet(f"{tmp_path}/out").where("fired").select("line", "fire_no", "line_id")
    assert sorted(map(tuple, got.collect())) == sorted(want)
