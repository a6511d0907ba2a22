"""Login throttling over the post log."""

from __future__ import annotations

import logging

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.exact import conform
from tillsight.session import checkpoint_root
from tillsight.sources.posts import requests

_log = logging.getLogger(__name__)

_OUT = "seq bigint, session_id string, ip_address string, window_start timestamp_ntz, attempt_no int, denied boolean"
_KEYS = ["session_id", "ip_address"]
_END = (
    "session_id string, ip_address string, chunk timestamp_ntz, start_ts timestamp_ntz, start_n int, "
    "end_ts timestamp_ntz, end_n int"
)


def _walk(ts: np.ndarray, start, n: int, span):
    """Window starts and attempt numbers from state (start, n); a window reopens after ``span``."""
    starts = np.empty(len(ts), dtype="datetime64[us]")
    nums = np.zeros(len(ts), dtype=np.int32)
    for i in range(len(ts)):
        if start is None or ts[i] > start + span:
            start, n = ts[i], 0
        n += 1
        starts[i], nums[i] = start, n
    return starts, nums, start, n


def _state(pdf: pd.DataFrame):
    s = pdf["start_ts"].iloc[0]
    return (None if pd.isna(s) else np.datetime64(s, "us")), int(pdf["start_n"].iloc[0])


def _ends(seconds: int):
    span = np.timedelta64(seconds, "s")

    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["event_ts", "seq"])
        start, n = _state(pdf)
        _, _, end, m = _walk(pdf["event_ts"].to_numpy(dtype="datetime64[us]"), start, n, span)
        first = pdf.iloc[0]
        return pd.DataFrame({"session_id": [first["session_id"]], "ip_address": [first["ip_address"]],
                             "chunk": [first["chunk"]], "start_ts": [pdf["start_ts"].iloc[0]],
                             "start_n": [n], "end_ts": [end], "end_n": [m]})

    return fn


def _rows(max_attempts: int, seconds: int):
    span = np.timedelta64(seconds, "s")

    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["event_ts", "seq"])
        start, n = _state(pdf)
        starts, nums, _, _ = _walk(pdf["event_ts"].to_numpy(dtype="datetime64[us]"), start, n, span)
        return pd.DataFrame({"seq": pdf["seq"].to_numpy(), "session_id": pdf["session_id"].to_numpy(),
                             "ip_address": pdf["ip_address"].to_numpy(), "window_start": starts,
                             "attempt_no": nums, "denied": nums > max_attempts})

    return fn


def _settle_starts(starts: DataFrame, fold_ends) -> DataFrame:
    """Rounds that re-fold chunks until each chunk starts in the state the chunk before it ended in."""
    ends = fold_ends(starts).checkpoint()
    w = Window.partitionBy(*_KEYS).orderBy("chunk")
    rounds = 0
    while True:
        cmp = ends.withColumn("exp_ts", F.lag("end_ts").over(w)).withColumn(
            "exp_n", F.coalesce(F.lag("end_n").over(w), F.lit(0))
        )
        dirty = cmp.where(~F.col("exp_ts").eqNullSafe(F.col("start_ts")) | (F.col("exp_n") != F.col("start_n")))
        dirty = dirty.select(*_KEYS, "chunk", F.col("exp_ts").alias("start_ts"), F.col("exp_n").alias("start_n"))
        dirty = dirty.checkpoint()
        if dirty.limit(1).count() == 0:
            break
        rounds += 1
        _log.info("throttle round %d re-folds chunks with corrected starts", rounds)
        kept = ends.join(dirty.select(*_KEYS, "chunk"), [*_KEYS, "chunk"], "left_anti")
        ends = kept.unionByName(fold_ends(dirty)).checkpoint()
    return ends.select(*_KEYS, "chunk", "start_ts", "start_n")


def throttled_attempts(form_posts: DataFrame, max_attempts: int = 5, seconds: int = 300) -> DataFrame:
    """Number login attempts per (session, address) within windows and flag those beyond ``max_attempts``.

    A window opens at a key's first attempt and reopens at the first attempt
    strictly later than its start plus ``seconds``; every attempt counts,
    successful or not. The window chain depends on earlier windows, so each
    key's attempts are cut into hourly chunks folded in parallel from a guessed
    state; rounds re-fold only chunks whose starting state differs from the
    end of the chunk before, until none do. A burst from one session is
    therefore spread over many tasks, and the result is the sequential one.
    """
    return _numbered(requests(form_posts, "login", "login"), max_attempts, seconds)


def lockouts(attempts: DataFrame, max_attempts: int = 5, seconds: int = 300) -> DataFrame:
    """Windows in which a session was denied the login page, from its attempts (``seq``, keys and ``event_ts``)."""
    # Who never tried more often than allowed was never denied.
    often = attempts.groupBy(*_KEYS).count().where(F.col("count") > max_attempts).select(*_KEYS)
    attempts = attempts.join(often, _KEYS, "left_semi")
    numbered = _numbered(attempts, max_attempts, seconds).join(attempts.select("seq", "event_ts"), "seq")
    out = numbered.groupBy(*_KEYS, "window_start").agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if("denied").alias("denied"),
        F.min(F.when(F.col("denied"), F.col("event_ts"))).alias("locked_at"), F.max("event_ts").alias("last_attempt"),
    ).where("denied > 0")
    return conform(
        out, "session_id string, ip_address string, window_start timestamp_ntz, attempts bigint, denied bigint, "
        "locked_at timestamp_ntz, last_attempt timestamp_ntz",
    )


def _numbered(attempts: DataFrame, max_attempts: int, seconds: int) -> DataFrame:
    checkpoint_root(attempts.sparkSession)
    hour = F.date_trunc("hour", "event_ts").cast("timestamp_ntz")
    attempts = attempts.select("seq", "session_id", "ip_address", "event_ts", hour.alias("chunk")).checkpoint()
    none = F.lit(None).cast("timestamp_ntz")
    starts = attempts.groupBy(*_KEYS, "chunk").agg(none.alias("start_ts"), F.lit(0).alias("start_n"))
    # A key whose attempts fall in one chunk starts with no open window: nothing to settle.
    split = starts.groupBy(*_KEYS).count().where(F.col("count") > 1).select(*_KEYS)
    single = starts.join(split, _KEYS, "left_anti")
    starts = starts.join(split, _KEYS, "left_semi").checkpoint()

    def fold_ends(st: DataFrame) -> DataFrame:
        return attempts.join(st, [*_KEYS, "chunk"]).groupBy(*_KEYS, "chunk").applyInPandas(_ends(seconds), _END)

    settled = single
    if starts.limit(1).count() > 0:
        settled = single.unionByName(_settle_starts(starts, fold_ends))
    out = (
        attempts.join(settled, [*_KEYS, "chunk"])
        .groupBy(*_KEYS, "chunk")
        .applyInPandas(_rows(max_attempts, seconds), _OUT)
    )
    return conform(out, _OUT)
