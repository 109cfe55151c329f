"""Late landings of made-up revisions, compared with a scan of all pairs."""

import datetime as dt
import random

from catalogflow.operators.revisions import late_revisions


def test_many_versions_in_any_order(spark):
    pick, start = random.Random(5), dt.datetime(2026, 1, 1)
    rows = [(n, f"{pick.randrange(3)}.json", pick.randrange(12), start + dt.timedelta(seconds=pick.randrange(60))) for n in range(300)]
    expected = set()
    for n, file, version, at in rows:
        earlier = [(v, t) for _, f, v, t in rows if f == file and t < at]
        newest = max((v for v, _ in earlier), default=-1)
        if newest > version:
            expected.add((n, file, version, newest, (at - min(t for v, t in earlier if v == newest)).seconds))
    log = spark.createDataFrame(rows + rows[:50], "rev_id bigint, file_name string, version bigint, ingested_at timestamp")
    found = late_revisions(log).select("rev_id", "file_name", "version", "newer_version", "behind_seconds").collect()
    assert len(found) == len(expected) > 100 and {tuple(r) for r in found} == expected
