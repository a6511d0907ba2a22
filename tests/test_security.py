import datetime as dt
import random

from tillsight.operators.security import throttled_attempts
from tillsight.sources.schemas import nullable_schema


def _loop(rows, max_attempts=5, seconds=300):
    out, state = {}, {}
    for seq, ts, sess, ip in sorted(rows, key=lambda r: (r[2], r[3], r[1], r[0])):
        start, n = state.get((sess, ip), (None, 0))
        if start is None or ts > start + dt.timedelta(seconds=seconds):
            start, n = ts, 0
        n += 1
        state[(sess, ip)] = (start, n)
        out[seq] = (start, n, n > max_attempts)
    return out


def test_bursts_across_hours_match_a_loop(spark):
    rnd = random.Random(3)
    t0 = dt.datetime(2025, 7, 1, 0, 0)
    rows, ts = [], t0
    for seq in range(1, 1500):
        ts += dt.timedelta(seconds=rnd.choice([1, 5, 30, 90, 200, 400]))
        # Made-up sessions: one hot session holds most attempts and runs across many hours.
        sess = "hot-session" if rnd.random() < 0.7 else f"s{rnd.randint(1, 5)}"
        rows.append((seq, ts, sess, "10.0.0.1"))
    rows.append((1499, rows[-1][1], rows[-1][2], rows[-1][3]))  # a redelivered copy
    posts = spark.createDataFrame(
        [(seq, ts, None, sess, ip, "login", "login", None, False) for seq, ts, sess, ip in rows],
        nullable_schema("form_posts"),
    )
    got = {r.seq: (r.window_start, r.attempt_no, r.denied) for r in throttled_attempts(posts).collect()}
    assert got == _loop(rows[:-1])
