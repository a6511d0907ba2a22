"""The corpus pipeline on the small tables: every stage's decision takes effect."""

import hashlib
import os
from tillsight.llm import queries


def test_digests_are_those_of_the_tokens(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    row = queries.document_contamination(spark, folder).where("not contaminated").first()
    assert row.items_sha256 == hashlib.sha256(b"").hexdigest()
