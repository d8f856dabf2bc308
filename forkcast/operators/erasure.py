"""Erasing users from every table that holds their data.

Erasing them from the rating log alone would not last: the next rebuild
would bring them back from the raw export, their requests or their
submissions. All six tables are therefore replaced together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forkcast.functions.parsing import int32_or_null
from forkcast.sources.versions import TableVersions

#: Tables whose rows name a user.
USER_TABLES = ("raw_ratings", "rating_log", "user_requests", "submitted_ratings")
#: Tables whose rows belong to a row of another table, that table, and the id they share.
DEPENDENT_TABLES = {
    "request_arrivals": ("user_requests", "request_id"),
    "submission_arrivals": ("submitted_ratings", "submission_id"),
}


def matching(rows: DataFrame, key: Column, ids: DataFrame, how: str) -> DataFrame:
    """``rows`` whose ``key`` is (left_semi) or isn't (left_anti) among the one column of ``ids``; NULL never is.

    The ids are not made distinct, and not checkpointed by a checked join: so
    adaptive execution can split the rows of a very active user, and no copy
    of the ids stays behind.
    """
    return rows.join(ids.toDF("_erased_id"), key == F.col("_erased_id"), how)


def erase_users(tables: dict[str, TableVersions], users: DataFrame) -> tuple[DataFrame, list[str]]:
    """Replace all six ``tables`` by versions without the rows of ``users`` (column ``user_id``).

    In the raw export a user is whoever cleaning reads from the text, so
    ' 0120' is user 120. Arrivals go with the request or submission they
    belong to. Old versions stay readable until all new ones are complete
    and their row counts add up. Then the old ones that these ``tables`` objects
    wrote are deleted.

    Returns the row counts of each table, and the folders of older versions
    that others wrote. Those still hold the users' data, and their owner must
    delete them.
    """
    ids = users.select("user_id")
    old = {name: tables[name].read() for name in (*USER_TABLES, *DEPENDENT_TABLES)}

    def split(name: str, how: str) -> DataFrame:
        if name in DEPENDENT_TABLES:
            owner, key = DEPENDENT_TABLES[name]
            return matching(old[name], F.col(key), split(owner, "left_semi").select(key), how)
        key = int32_or_null("user_id") if name == "raw_ratings" else F.col("user_id")
        return matching(old[name], key, ids, how)

    counts = []
    for name, rows in old.items():
        before, removed = rows.count(), split(name, "left_semi").count()
        after = tables[name].replace(split(name, "left_anti"), expected=before - removed).count()
        counts.append((name, before, removed, after))
    left = [path for name in old for path in tables[name].delete_old()]
    report = "table_name string, rows_before bigint, rows_removed bigint, rows_after bigint"
    return users.sparkSession.createDataFrame(counts, report), left
