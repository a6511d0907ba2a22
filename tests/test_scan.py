import random

from pyspark.sql import functions as F

from tillsight.functions.scan import floored_balances, prefix_sums


def test_prefix_sums_match_loop_with_hot_key(spark):
    rnd = random.Random(7)
    rows = []
    for seq in range(1, 3001):
        key = 1 if rnd.random() < 0.4 else rnd.randint(2, 9)  # key 1 holds ~40% of rows
        rows.append((key, seq, rnd.randint(-5, 9)))
    df = spark.createDataFrame(rows, "k int, seq long, v int").repartition(7)
    got = prefix_sums(df, ["k"], ["seq"], {"run": F.col("v"), "before": F.col("v")},
                      chunk=F.floor(F.col("seq") / 97), inclusive=True)
    got = {r.seq: r.run for r in got.collect()}
    ex = prefix_sums(df, ["k"], ["seq"], {"b": F.col("v")}, chunk=F.floor(F.col("seq") / 50), inclusive=False)
    ex = {r.seq: r.b for r in ex.collect()}
    acc = {}
    for k, seq, v in rows:
        assert ex[seq] == acc.get(k, 0)
        acc[k] = acc.get(k, 0) + v
        assert got[seq] == acc[k]


def test_floored_balances_match_loop(spark):
    rnd = random.Random(11)
    rows = [(seq, rnd.choice([-1, 1]) * rnd.randint(0, 500)) for seq in range(1, 2001)]
    df = spark.createDataFrame(rows, "seq long, d int")
    got = floored_balances(df, [], ["seq"], F.col("d"), F.lit(100), chunk=F.floor(F.col("seq") / 61))
    got = {r.seq: r.balance for r in got.collect()}
    b = 100
    for seq, d in rows:
        b = max(0, b + d)
        assert got[seq] == b
