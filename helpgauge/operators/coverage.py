"""Greedy maximum coverage: select a few articles that together cover as many users as possible."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helpgauge.sources.folders import cached


def greedy_cover(user_articles: DataFrame, steps: int) -> DataFrame:
    """Select up to `steps` articles, each time taking the one that covers the most new users.

    The input is partitioned by user once, so each iteration shuffles only per-article counts and
    collects a single row. Ties are broken by the smallest article ID.

    Args:
        user_articles: Distinct, non-null (`uid`, `eid`) pairs.
        steps: Maximum number of articles to select. Stops early if no article covers a new user.

    Returns:
        The `place`, `eid` and `new_users` of each selected article.
    """
    selected_eids, gains = [], []
    with cached(
        user_articles.repartition("uid").sortWithinPartitions("uid")
    ) as by_user:
        for _ in range(steps):
            covered_users = by_user.filter(F.col("eid").isin(selected_eids))
            new_user_counts = (
                by_user.join(covered_users, "uid", "anti").groupBy("eid").count()
            )
            best = new_user_counts.orderBy(F.desc("count"), "eid").first()
            if best is None:
                break
            selected_eids.append(best["eid"])
            gains.append(best["count"])
    selection = pa.table(
        {
            "place": range(1, len(selected_eids) + 1),
            "eid": selected_eids,
            "new_users": gains,
        }
    )
    return user_articles.sparkSession.createDataFrame(
        selection, "place INT, eid STRING, new_users BIGINT"
    )
