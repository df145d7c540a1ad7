"""Jobs without a SQL statement, checked against plain-Python versions on the smallest tables."""

import os
from collections import defaultdict

import pytest

from slaframe import jobs

S = "Não informado"


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def rows(spark, folder):
    return [r.asDict() for r in jobs.current(spark, folder).collect()]


def _dates_ok(p, r):
    if r["opened_at"] is None:
        return False
    day = r["opened_at"].date()
    return (p.opened_from is None or day >= p.opened_from) and (p.opened_to is None or day <= p.opened_to)


def test_scorecard_rounding(spark, folder, rows):
    groups = defaultdict(list)
    for r in rows:
        groups[(r["period"], r["agent"])].append(r)
    got = {(r["period"], r["agent"]): r for r in jobs.agent_scorecard(spark, folder).collect()}
    assert set(got) == set(groups)
    for key, items in groups.items():
        secs = [(r["closed_at"] - r["opened_at"]).total_seconds() for r in items
                if r["opened_at"] is not None and r["closed_at"] is not None]
        mean = round(sum(secs) / (3600.0 * len(secs)), 1) if secs else 0.0
        w = sum(r["sla_status"] == "within" for r in items)
        o = sum(r["sla_status"] == "over" for r in items)
        rate = round(100 * w / (w + o), 1) if w + o else 0.0
        assert got[key]["mean_hours"] == mean, key
        assert got[key]["sla_rate"] == rate, key
        assert got[key]["assigned"] == len(items)
    per_desk = defaultdict(int)
    for r in jobs.desk_agent_scorecard(spark, folder).collect():
        per_desk[(r["period"], r["agent"])] += r["assigned"]
    assert per_desk == {key: len(items) for key, items in groups.items()}
