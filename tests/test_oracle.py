"""Every report and lookup that SQL can state exactly equals its DuckDB
statement, on the generated tables and on the copy with odd rows."""

from __future__ import annotations

import pytest

from chorus.plans import audience_reports, trend_reports
from tests.conftest import duck, tables_dir

_connections: dict[str, object] = {}


def _duck(folder: str):
    if folder not in _connections:
        _connections[folder] = duck(folder)
    return _connections[folder]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_approximate_trend_is_within_its_bound(spark, data_root, tables):
    folder = tables_dir(data_root, tables)
    exact = {(r[0], r[1]): r[2] for r in _duck(folder).execute(trend_reports.DAILY_TOPIC_TREND_SQL).fetchall()}
    approx = {(r[0], r[1]): r[2] for r in trend_reports.community_trend_day_approx(spark, folder).collect()}
    assert approx.keys() == exact.keys()
    for key, n in exact.items():
        assert abs(approx[key] - n) <= 0.05 * n + 1 and (approx[key] == 0) == (n == 0), key


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_audiences_are_within_their_bound(spark, data_root, tables):
    folder = tables_dir(data_root, tables)
    exact = {r[:2]: r[2:] for r in _duck(folder).execute(audience_reports.ACTIVE_USERS_SQL).fetchall()}
    about = {tuple(r[:2]): tuple(r[2:]) for r in audience_reports.active_users(spark, folder).collect()}
    assert about.keys() == exact.keys()
    assert all(abs(a - n) <= 0.05 * n + 1 for key in exact for a, n in zip(about[key], exact[key]))
