"""The raw form-post log: requests of one page and action, one row per ``seq``.

A redelivered post repeats its ``seq`` with identical content, so keeping
one row per ``seq`` removes redeliveries; a double submit has a new ``seq``
and stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def requests(form_posts: DataFrame, page: str, actions) -> DataFrame:
    """Posts of ``page`` with one of ``actions`` (a string or a list), one row per ``seq``."""
    actions = [actions] if isinstance(actions, str) else list(actions)
    return form_posts.where((F.col("page") == page) & F.col("action").isin(actions)).dropDuplicates(["seq"])


def field(name: str):
    """A field of the post, as sent (NULL when the form did not send it)."""
    return F.col("post").getField(name)
