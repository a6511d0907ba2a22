"""Refused checkouts and repeated forms, against going through the log request by request."""

import datetime as dt
import os

import pytest

from tests.model import cart_lines, checkout_model, post_log_model, requests, table
from tillsight.plans import jobs


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_checkout_rejects(spark, size):
    location = os.path.join(os.environ["TEST_DATA_DIR"], size)
    checks, admitted = checkout_model(location)
    stock = {p["id"]: p["stock_qty"] for p in table(location, "products")}
    want = {}
    for r in requests(table(location, "form_posts"), "transactions", {"create"}):
        lines = {line: (product, quantity) for line, product, quantity, _ in cart_lines(r["post"]["items"])[1]}
        valid, reason, failed = checks[r["seq"]]
        if not valid:
            want[r["seq"]] = ("validation", reason, failed, lines[failed][0] if failed else None)
            continue
        left = dict(stock)
        for line, (product, quantity) in lines.items():
            left[product] -= quantity
            if left[product] < 0 and failed is None:
                failed = line
        ok, reason = admitted[r["seq"]]
        if ok:
            stock = left
        else:
            want[r["seq"]] = ("admission", reason, failed, lines[failed][0]) if reason == "out_of_stock" else ("admission", reason, None, None)
    assert {r.seq: tuple(r)[1:] for r in jobs.checkout_rejects_job(spark, location).collect()} == want


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_double_submits(spark, size):
    location = os.path.join(os.environ["TEST_DATA_DIR"], size)
    applied, last, want, seen = post_log_model(location)[0], {}, {}, set()
    for r in sorted(table(location, "form_posts"), key=lambda r: (r["event_ts"], r["seq"])):
        if r["page"] == "login" or r["seq"] in seen:
            continue
        seen.add(r["seq"])
        key = (r["session_id"], r["ip_address"], r["user_id"], r["page"], r["action"], tuple(r["post"].values()))
        ts, first = last.get(key, (None, None))
        if ts is None or r["event_ts"] - ts > dt.timedelta(seconds=5):
            first = r["seq"]
        else:
            done = applied.get(r["seq"])
            want[r["seq"]] = (first, r["page"], r["action"], *((done[2], *done[4:]) if done else (None,) * 3))
        last[key] = (r["event_ts"], first)
    got = {r.seq: tuple(r)[1:] for r in jobs.double_submits_job(spark, location).collect()}
    assert got == want and want
