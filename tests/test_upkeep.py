import os

import pytest

from tests.model import (
    cleanse_model,
    customer_upsert_model,
    deactivate_model,
    expense_delete_model,
    expense_upsert_model,
    last_login_model,
    product_upsert_model,
    user_upsert_model,
)
from tillsight.plans import jobs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def location(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_cleanse_product_posts(spark, location):
    got = {r.seq: tuple(r)[1:] for r in jobs.cleanse_product_posts_job(spark, location).collect()}
    assert got == cleanse_model(location)


def test_deactivate_records(spark, location):
    got = {r.seq: (r.page, r.target_id, r.applied, r.reason) for r in jobs.deactivate_records_job(spark, location).collect()}
    assert got == deactivate_model(location)


def test_customer_upsert(spark, location):
    got = {r.seq: (r.customer_id, r.action, r.accepted, r.reason, r.credit_limit)
           for r in jobs.customer_upsert_job(spark, location).collect()}
    assert got == customer_upsert_model(location)


def test_expense_upsert_and_delete(spark, location):
    got = {r.seq: (r.expense_id, r.action, r.accepted, r.amount, r.expense_date)
           for r in jobs.expense_upsert_job(spark, location).collect()}
    assert got == expense_upsert_model(location)
    assert {r.id for r in jobs.expense_delete_job(spark, location).collect()} == expense_delete_model(location)


def test_last_login(spark, location):
    assert {r.id: r.last_login for r in jobs.last_login_job(spark, location).collect()} == last_login_model(location)


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1", "odd"])
def test_product_and_user_upserts(spark, size):
    location = os.path.join(os.environ["TEST_DATA_DIR"], size)
    got = {r.seq: (r.product_id, r.action, r.accepted, r.reason) for r in jobs.product_upsert_job(spark, location).collect()}
    assert got == product_upsert_model(location)
    got = {r.seq: (r.user_id, r.action, r.accepted, r.reason) for r in jobs.user_upsert_job(spark, location).collect()}
    assert got == user_upsert_model(location)
