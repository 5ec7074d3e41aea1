"""Ordered numbering equals a plain window, also for a hot group."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from cadenza.operators.sequence import number_rows


def _rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_distributed_matches_window(spark):
    # one hot group holding most rows, many small ones, a null group
    data = [(1 if i % 3 else (i % 17), i * 7 % 101, i) for i in range(3000)] + [(None, 5, 99999)]
    df = spark.createDataFrame(data, "g int, t int, id int")
    order = [F.col("t").asc(), F.col("id").asc()]
    got = number_rows(df, order, group=["g"], name="n", partitions=7)
    want = df.withColumn("n", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    assert _rows(got, ["g", "id", "n"]) == _rows(want, ["g", "id", "n"])


def test_distributed_global_order(spark):
    df = spark.createDataFrame([(i, (i * 37) % 1000) for i in range(1000)], "id int, k int")
    got = number_rows(df, [F.col("k").desc(), F.col("id").asc()], name="n", partitions=5)
    want = df.withColumn("n", F.row_number().over(Window.orderBy(F.col("k").desc(), F.col("id").asc())))
    assert _rows(got, ["id", "n"]) == _rows(want, ["id", "n"])


def test_input_is_evaluated_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def count(frames):
        for f in frames:
            seen.add(len(f))
            yield f

    df = spark.range(500).mapInPandas(count, "id long")
    got = number_rows(df, [F.col("id").desc()], name="n").collect()
    assert sorted(r.n for r in got) == list(range(1, 501))
    assert seen.value == 500
