"""Every query with a fixed result equals its reference SQL, on two table folders.

``sf0.01`` is the regular test scale; ``odd`` adds nulls, repeated rows and
repeated keys to the same tables.
"""

from __future__ import annotations

import pytest

from snaptrack.plans import queries
from snaptrack.plans.reference_sql import BY_QUERY
from tests.conftest import assert_same_rows, data_dir, duck, rows_of_spark, rows_of_sql

# The streaming ingest is checked against the same SQL in its own test.
NAMES = sorted(n for n in BY_QUERY if n != "watch_releases")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, folder, con, name):
    got = rows_of_spark(getattr(queries, name)(spark, folder))
    want = rows_of_sql(con, BY_QUERY[name])
    assert_same_rows(got, want)


def test_page_export_is_the_first_page_in_eight_columns(spark):
    from snaptrack.operators import reports
    from snaptrack.sources import tables

    changes = tables.changes(spark, data_dir("odd"))
    page = reports.page_changes(changes, per_page=500, change_type="city_changed").collect()
    out = reports.page_export(changes, change_type="city_changed").collect()
    assert out[0].__fields__ == ["postal_code", "change_type", "province", "fsa",
                                 "snapshot_before", "snapshot_after", "old_value", "new_value"]
    assert [(r["postal_code"], r["old_value"] or "") for r in page] == [
        (r["postal_code"], r["old_value"]) for r in out]
