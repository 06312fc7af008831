"""Device histories and rings of linked applications."""

from __future__ import annotations

import pytest

from compare import compare, duck
from kestrel.plans import rings, rings_sql
from kestrel.plans.features import current
from kestrel.sources.tables import read_table


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_device_history_equals_reference_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    ok, detail = compare(rings.device_history_features(spark, folder), duck(folder), rings_sql.DEVICE_HISTORY_FEATURES_SQL)
    assert ok, detail


def test_history_ends_before_the_application(spark):
    apps = spark.sql("""SELECT * FROM VALUES
        (1L, 'd', timestamp'2026-01-01 00:00:00', 1), (2L, 'd', timestamp'2026-01-01 06:00:00', 0),
        (3L, 'd', timestamp'2026-01-01 06:00:00', 1), (4L, 'd', timestamp'2026-01-01 12:00:01', null),
        (5L, null, timestamp'2026-01-01 12:00:01', 1), (6L, 'd', timestamp'2026-04-01 00:00:00', 0)
        AS t(row_id, device_id, applied_at, fraud_bool)""")
    found = {r[0]: tuple(r)[2:] for r in rings.device_history(apps).collect()}
    assert found[1] == found[5] == (0, 0, 0, 0, None)
    assert found[2] == found[3] == (1, 1, 1, 1, 6.0)
    assert found[4] == (0, 3, 3, 2, pytest.approx(6 + 1 / 3600))
    assert found[6][:4] == (0, 0, 0, 0) and found[6][4] > 2000
    assert rings.device_history(apps.limit(0)).count() == 0


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_rings_equal_a_search_over_links(spark, request, which):
    folder = request.getfixturevalue(which)
    apps = {r["row_id"]: r for r in current(spark, folder).select("row_id", "device_id", "fraud_bool").collect()}
    shared: dict = {}
    for r in apps.values():
        if r["device_id"] is not None:
            shared.setdefault(("device", r["device_id"]), set()).add(r["row_id"])
    keys = {f"AP-{i}": i for i in apps}
    for r in read_table(spark, folder, "face_captures").select("applicant_id", "subject_id").collect():
        if r["subject_id"] is not None and r["applicant_id"] in keys:
            shared.setdefault(("subject", r["subject_id"]), set()).add(keys[r["applicant_id"]])
    of: dict = {}
    for what, ids in shared.items():
        for i in ids:
            of.setdefault(i, []).append(what)
    want, left = [], set(apps)
    while left:
        ring, reached = set(), [min(left)]
        things = set()
        while reached:
            i = reached.pop()
            if i not in ring:
                ring.add(i)
                for what in of.get(i, []):
                    if what not in things:
                        things.add(what)
                        reached.extend(shared[what])
        left -= ring
        if len(ring) > 1:
            kinds = [kind for kind, _ in things]
            fraud = sum(apps[i]["fraud_bool"] == 1 for i in ring)
            want += [(i, min(ring), len(ring), kinds.count("device"), kinds.count("subject"), fraud) for i in ring]
    assert sorted(map(tuple, rings.application_rings(spark, folder).collect())) == sorted(want)
