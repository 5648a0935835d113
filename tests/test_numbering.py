import random

from pyspark.sql import functions as F

from rillet.operators import numbering


def _rows(n, parts=3, seed=1, keys=("ripple", "a", "b", None, "")):
    rnd = random.Random(seed)
    rows, seen = [], set()
    while len(rows) < n:
        p, o = rnd.randrange(parts), rnd.randrange(10_000)
        if (p, o) in seen:
            continue
        seen.add((p, o))
        k = "ripple" if rnd.random() < 0.4 else rnd.choice(keys)
        rows.append((p, o, k))
    return rows


def test_number_rows_matches_sort(spark):
    rows = _rows(600)
    df = spark.createDataFrame(rows + rows[:50], "part_id INT, msg_offset LONG, value STRING")  # copies
    got = {(r.part_id, r.msg_offset): r.seq for r in numbering.number_rows(df, block=37).collect()}
    want = {k: i for i, k in enumerate(sorted((p, o) for p, o, _ in rows))}
    assert got == want


def test_running_count_matches_brute_force(spark):
    rows = _rows(800, seed=2)
    df = spark.createDataFrame(rows, "part_id INT, msg_offset LONG, value STRING").repartition(5)
    got = {(r.part_id, r.msg_offset): r["count"] for r in numbering.running_count(df, "value", block=53).collect()}
    want, seen = {}, {}
    for p, o, k in sorted(rows, key=lambda r: (r[0], r[1])):
        seen[k] = seen.get(k, 0) + 1
        want[(p, o)] = seen[k]
    assert got == want


def test_numbering_independent_of_partitions(spark):
    rows = _rows(300, seed=3)
    df = spark.createDataFrame(rows, "part_id INT, msg_offset LONG, value STRING")
    a = numbering.number_rows(df.repartition(1), block=11).orderBy("seq").collect()
    b = numbering.number_rows(df.repartition(7), block=11).orderBy("seq").collect()
    assert a == b


def test_small_word_sequence(spark):
    # July, "by ", July, july, by, July -> occurrences 1, 1, 2, 1, 1, 3
    words = ["July", "by ", "July", "july", "by", "July"]
    df = spark.createDataFrame([(0, i, w) for i, w in enumerate(words)], "part_id INT, msg_offset LONG, value STRING")
    got = [r["count"] for r in numbering.running_count(df, "value").orderBy("msg_offset").collect()]
    assert got == [1, 1, 2, 1, 1, 3]
    seq = [r.seq for r in numbering.number_rows(df).orderBy("msg_offset").collect()]
    assert seq == [0, 1, 2, 3, 4, 5]
    assert numbering.number_rows(df.where(F.lit(False))).count() == 0


def test_few_rows_are_numbered_without_joining_blocks(spark):
    # Made-up offsets with gaps in two partitions.
    rows = spark.createDataFrame([(p, 70_000 * i) for i in (3, 1, 2, 0) for p in (1, 0)], "part_id int, msg_offset long")
    few = numbering.number_rows(rows, distinct=False, cache=False, n_rows=8)
    many = numbering.number_rows(rows, distinct=False, cache=False, n_rows=8, block=4)
    assert sorted(map(tuple, few.collect())) == sorted(map(tuple, many.select(few.columns).collect()))
    assert [r["seq"] for r in few.orderBy("part_id", "msg_offset").collect()] == list(range(8))
    assert "Join" not in few._jdf.queryExecution().optimizedPlan().toString()
