"""The salted and shuffled join paths give the same results as the broadcast paths.

Tiny thresholds force every actor with more than a few edges to be salted and
every frontier to be shuffled rather than broadcast.
"""

from __future__ import annotations

import pytest

from helpers import rows_of_spark
from replygraph.plans import ranking, search


@pytest.mark.parametrize("job", [search.bfs, search.bfs_level_sizes_per_set, search.friend_recommendations,
                                 ranking.pagerank, ranking.pagerank_keep_all_nodes, ranking.pagerank_per_layer,
                                 ranking.transition_weights])
def test_same_results(spark, sf001, job):
    plain = rows_of_spark(job(spark, sf001), digits=9)
    spark.conf.set("spark.replygraph.hotKeyRows", "3")
    spark.conf.set("spark.replygraph.broadcastRowLimit", "0")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        salted = rows_of_spark(job(spark, sf001), digits=9)
    finally:
        for key in ("spark.replygraph.hotKeyRows", "spark.replygraph.broadcastRowLimit",
                    "spark.sql.autoBroadcastJoinThreshold"):
            spark.conf.unset(key)
    assert salted == plain
