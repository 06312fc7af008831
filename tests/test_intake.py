"""Intake of tables and files in the shapes they are delivered in."""

from __future__ import annotations

from kestrel.session import scratch_path
from kestrel.sources.files import read_application_csv, write_application_csv
from kestrel.sources.tables import APPLICATION_COLUMNS, applications


def test_file_parts_without_header_keep_their_first_line(spark, sf0001):
    rows = applications(spark, sf0001).select(*APPLICATION_COLUMNS).limit(20)
    path = scratch_path(spark, "delivered")
    write_application_csv(rows.coalesce(1), path)
    # Made-up lines: a part without header whose lines are malformed.
    spark.createDataFrame([("1,short",), ("2,short too",)], "value string").coalesce(1).write.mode("append").text(path)
    good, bad = read_application_csv(spark, path)
    assert good.count() == 20
    assert sorted(r.raw_line for r in bad.collect()) == ["1,short", "2,short too"]
