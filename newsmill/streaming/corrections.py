"""The versions of an article compared with one another as they arrive.

Per article, the stream keeps the receive time, outlet and a digest of each
column of every version. That is all a comparison needs, so texts are not
kept. Articles may be corrected at any time, so their state has no end date.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

COMPARED = ("outlet", "published_at", "title", "text", "subject")
CORRECTIONS = "feed_id bigint, received bigint, outlet string, previous bigint, changed array<string>"


def _new_corrections(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    versions = {int(at): kept for at, kept in json.loads(state.get[0]).items()} if state.exists else {}
    new = {}
    for batch in batches:
        for row in batch.itertuples(index=False):
            if row.received not in versions:
                new[row.received] = [row.outlet, list(row.digests)]
    if not new:
        return
    versions |= new
    state.update((json.dumps(versions),))
    order = sorted(versions)
    # A version that arrives late also changes what the one after it is compared with.
    pairs = [(before, at) for before, at in zip(order, order[1:]) if before in new or at in new]
    rows = [
        (key[0], at, versions[at][0], before, [name for name, a, b in zip(COMPARED, versions[before][1], versions[at][1]) if a != b])
        for before, at in pairs
    ]
    yield pd.DataFrame(rows, columns=["feed_id", "received", "outlet", "previous", "changed"])


def corrections(feed: DataFrame) -> DataFrame:
    """Stream of corrections: each version with the one before it and the columns that differ.

    A row replaces earlier ones with the same ``feed_id`` and ``received``.
    Times are microseconds since 1970. Repeated deliveries give no rows.
    """
    digests = [F.md5((F.unix_micros(c) if c == "published_at" else F.col(c)).cast("string")) for c in COMPARED]
    versions = feed.select("feed_id", F.unix_micros("received_at").alias("received"), "outlet", F.array(*digests).alias("digests"))
    return versions.groupBy("feed_id").applyInPandasWithState(
        _new_corrections, CORRECTIONS, "versions string", "update", GroupStateTimeout.NoTimeout
    )
