"""Name variants, indexed filters, month summaries and numbering, against plain Python; all rows are made up."""

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from slaframe.operators import kpis, quality, summaries
from slaframe.operators.filter_index import filter_volumes, match_filters
from slaframe.operators.numbering import numbered

TICKETS = "id int, period date, opened_at timestamp_ntz, customer string, main_category string, request string, agent string, sla_status string, status_72h string, field string"
FILTERS = (
    "preset_id bigint, customers array<string>, main_categories array<string>, requests array<string>, agents array<string>, "
    "sla_statuses array<string>, h72_statuses array<string>, opened_from date, opened_to date"
)


@pytest.fixture(scope="module")
def rows():
    """A customer with a third of all tickets, repeated tickets, and some without an opening date."""
    rng = random.Random(3)
    made = []
    for i in range(600):
        month = dt.date(2026, rng.randint(1, 6), 1)
        opened = None if i % 17 == 0 else dt.datetime(2026, month.month, rng.randint(1, 28), 23, 59)
        customer = "c0" if i % 3 == 0 else f"c{rng.randrange(40)}"
        made.append((i, month, opened, customer, f"m{rng.randrange(4)}", f"r{int(rng.random() ** 3 * 30)}", f"a{rng.randrange(6)}",
                     rng.choice(["within", "over", "open"]), rng.choice(["within", "over"]), "extra"))
    return made + made[:50]


@pytest.fixture(scope="module")
def tickets(spark, rows):
    return spark.createDataFrame(rows, TICKETS).repartition(5)


def random_filters(number: int) -> list[tuple]:
    rng = random.Random(4)
    pick = lambda letter, most: rng.choice([None, [], [], [f"{letter}{rng.randrange(most)}" for _ in range(rng.randint(1, 5))]])
    day = lambda: rng.choice([None, None, dt.date(2026, rng.randint(1, 7), rng.randint(1, 28))])
    made = [(i, pick("c", 45), pick("m", 5), pick("r", 30), pick("a", 6), rng.choice([[], ["over"], ["over", None]]), [], day(), day()) for i in range(number)]
    nothing = [[]] * 6
    made += [(number, *nothing, None, None), (number + 1, [None], *nothing[1:], None, None), (number + 2, *nothing, dt.date(2026, 5, 2), dt.date(2026, 3, 1))]
    return made + [(number + 3, *nothing, dt.date(1900, 1, 1), dt.date(2026, 3, 5)), (number + 4, ["unknown"], *nothing[1:], None, None)]


def passes(row: tuple, rule: tuple) -> bool:
    opened, values = row[2], row[3:9]
    lists = all(value in allowed for value, allowed in zip(values, rule[1:7]) if allowed)
    return bool(opened) and lists and (not rule[7] or opened.date() >= rule[7]) and (not rule[8] or opened.date() <= rule[8])


def test_indexed_filters_equal_a_plain_test(spark, tickets, rows):
    rules = random_filters(300)
    table = spark.createDataFrame(rules, FILTERS)
    found = match_filters(tickets, table)
    assert found.columns == ["preset_id", *tickets.columns]
    want = Counter((rule[0], row[0]) for rule in rules for row in rows if passes(row, rule))
    assert Counter((row.preset_id, row.id) for row in found.select("preset_id", "id").collect()) == want
    volumes = {row.preset_id: (row.total, row.sla_over, row.open) for row in filter_volumes(tickets, table).collect()}
    for rule in rules:
        kept = [row[7] for row in rows if passes(row, rule)]
        assert volumes[rule[0]] == (len(kept), kept.count("over"), kept.count("open"))
    assert match_filters(tickets.limit(0), table).count() == 0 == match_filters(tickets, table.limit(0)).count()


def test_ranges_follow_from_month_summaries(tickets, rows):
    found = {(row.first_period, row.last_period): row for row in summaries.range_summaries(summaries.month_summaries(tickets)).collect()}
    months = sorted({row[1] for row in rows})
    assert set(found) == {(a, b) for a in months for b in months if a <= b}
    for (first, last), row in found.items():
        inside = [one for one in rows if first <= one[1] <= last]
        requests = Counter(one[5] for one in inside)
        assert row.tickets == len(inside)
        assert abs(row.approx_customers - len({one[3] for one in inside})) <= 0.05 * len({one[3] for one in inside})
        assert requests[row.top_request] == max(requests.values()) == row.est_top_tickets
    assert summaries.range_summaries(summaries.month_summaries(tickets.limit(0))).count() == 0


def test_numbering_spans_ranges(spark):
    values = [(group, f"v{i:04}", i % 7) for group, size in (("large", 3000), ("small", 3), ("one", 1)) for i in range(size)]
    rows = spark.createDataFrame(values, "g string, value string, n int").repartition(6)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = numbered(rows, ["g"], [F.desc("n"), F.asc("value")], "rank").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    for group in ("large", "small", "one"):
        own = sorted((row for row in found if row.g == group), key=lambda row: (-row.n, row.value))
        assert [row["rank"] for row in own] == list(range(1, len(own) + 1))
    assert len(found) == len(values)


def test_frequent_requests(tickets, rows):
    counts, totals = Counter((row[1], row[5]) for row in rows), Counter(row[1] for row in rows)
    want = {(*key, float(count)) for key, count in counts.items() if count >= 0.05 * totals[key[0]]}
    assert set(map(tuple, kpis.approx_top_requests(tickets, 0.05).collect())) == want and len(want) > 6


def test_customer_name_variants(spark):
    names = ["Órbita Sul"] * 3 + ["ORBITA SUL", "orbita-sul"] + ["Beta", "beta"] + ["Só uma"] * 2 + ["--", "?!"]
    found = quality.customer_name_variants(spark.createDataFrame([(name,) for name in names], "customer string"))
    assert sorted(map(tuple, found.collect())) == [
        ("beta", "Beta", 1, 2, "Beta"),
        ("beta", "beta", 1, 2, "Beta"),
        ("orbita sul", "ORBITA SUL", 1, 5, "Órbita Sul"),
        ("orbita sul", "orbita-sul", 1, 5, "Órbita Sul"),
        ("orbita sul", "Órbita Sul", 3, 5, "Órbita Sul"),
    ]
