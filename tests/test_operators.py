"""Operators on small tables built here, with nulls, empty text, case variants and padded text."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gridlens.operators import filters, grouping, paging
from gridlens.operators.editing import apply_edits, classify_edits, row_select
from gridlens.operators.view import grid_view

SALES_SCHEMA = (
    "id bigint, region string, product string, qty int, amount decimal(10,2), sold_at timestamp_ntz, active boolean"
)
SALES = [
    (1, "east", "bolt", 2, Decimal("10.10"), dt.datetime(2024, 1, 1, 0, 0, 0), True),
    (2, "east", "bolt", 3, Decimal("20.20"), dt.datetime(2024, 1, 1, 23, 59, 59), False),
    (3, "east", None, 1, Decimal("5.00"), dt.datetime(2024, 1, 2, 0, 0, 0), True),
    (4, "west", "nut", None, None, None, None),
    (5, None, "nut", 4, Decimal("20.20"), dt.datetime(2024, 2, 29, 12, 0, 0), True),
    (6, "", "Bolt", -1, Decimal("-7.50"), dt.datetime(2024, 3, 1, 0, 0, 0), False),
    (7, "East", " bolt ", 0, Decimal("0.00"), dt.datetime(2024, 3, 1, 8, 0, 0), True),
]
EDITS = [
    (1, "amount", "11.00", 1),
    (1, "amount", "12.00", 2),
    (2, "qty", None, 3),
    (3, "region", "west", 4),
    (99, "qty", "1", 5),
]


@pytest.fixture()
def sales(spark):
    return spark.createDataFrame(SALES, SALES_SCHEMA)


@pytest.fixture()
def sales_edits(spark):
    return spark.createDataFrame(EDITS, "id bigint, column_name string, new_value string, seq bigint")


def triples(df, key):
    return {r[key]: (r["leaf_count"], r["sum_qty"], r["sum_amount"]) for r in df.collect()}


def ids(df):
    return sorted(r["id"] for r in df.collect())


def test_group_sum_before_and_after_edits(sales, sales_edits):
    before = triples(grouping.group_sum(sales, ["region"], ["qty", "amount"]), "region")
    assert before == {
        None: (1, 4, Decimal("20.20")),
        "": (1, -1, Decimal("-7.50")),
        "East": (1, 0, Decimal("0.00")),
        "east": (3, 6, Decimal("35.30")),
        "west": (1, None, None),
    }
    edited = apply_edits(sales, sales_edits, ["id"])
    after = triples(grouping.group_sum(edited, ["region"], ["qty", "amount"]), "region")
    assert after["east"] == (2, 2, Decimal("32.20"))
    assert after["west"] == (2, 1, Decimal("5.00"))
    assert {k: v for k, v in after.items() if k not in ("east", "west")} == {
        k: v for k, v in before.items() if k not in ("east", "west")
    }
    assert edited.count() == sales.count() and edited.schema == sales.schema


def test_group_tree_levels(sales):
    tree = grouping.group_tree(sales, ["region", "product"], ["qty", "amount"])
    rows = tree.collect()
    assert len(rows) == 11
    east_null = {(r["level"]): (r["leaf_count"], r["sum_qty"], r["sum_amount"])
                 for r in rows if r["region"] == "east" and r["product"] is None}
    assert east_null == {1: (3, 6, Decimal("35.30")), 2: (1, 1, Decimal("5.00"))}
    for parent in (r for r in rows if r["level"] == 1):
        children = [r for r in rows if r["level"] == 2 and r["region"] == parent["region"]]
        assert sum(c["leaf_count"] for c in children) == parent["leaf_count"]


def test_default_values_are_numeric_only(sales):
    assert grouping.value_columns(sales, ["region"], None) == ["id", "qty", "amount"]
    with pytest.raises(TypeError):
        grouping.group_sum(sales, ["region"], ["product"])


def test_sort_orders(sales):
    desc = paging.sort_rows(sales, ["id"], [("amount", "desc")])
    assert [r["id"] for r in desc.collect()] == [2, 5, 1, 3, 7, 6, 4]
    asc = paging.sort_rows(sales, ["id"], [("amount", "asc")])
    assert [r["id"] for r in asc.collect()] == [4, 6, 7, 3, 1, 2, 5]


def test_expand_null_group(sales):
    assert ids(grouping.group_expand(sales, ["region"], [None])) == [5]


def test_filters(sales):
    assert ids(sales.where(filters.filter_number("qty", "between", 1, 3))) == [1, 2, 3]
    assert ids(sales.where(filters.filter_number("qty", "!=", 2))) == [2, 3, 5, 6, 7]
    assert ids(sales.where(filters.filter_date("sold_at", "on", "2024-01-01"))) == [1, 2]
    assert ids(sales.where(filters.filter_text("product", "contains", "bol"))) == [1, 2, 6, 7]
    assert ids(sales.where(filters.filter_set("region", ["west", None]))) == [4, 5]
    assert ids(sales.where(filters.filter_set("region", ["west"]))) == [4]


def test_pages(sales):
    page = paging.page_fetch(sales, ["id"], 2, 3, [("amount", "desc")])
    assert [(r["id"], r["row_no"]) for r in page.collect()] == [(3, 4), (7, 5), (6, 6)]
    assert paging.page_fetch(sales, ["id"], 9, 3).count() == 0
    summary = paging.page_summary(sales, 3).first()
    assert (summary["total_rows"], summary["total_pages"]) == (7, 3)
    empty = paging.page_summary(sales.limit(0), 3).first()
    assert (empty["total_rows"], empty["total_pages"]) == (0, 0)
    with pytest.raises(ValueError):
        paging.page_fetch(sales, ["id"], 0, 3)


def test_edit_classification(spark, sales):
    # Made-up edit log for the test: ties, unknown columns, keys and unreadable values.
    log = spark.createDataFrame(
        [
            (10, 1, "AMOUNT", "1.50", 1),
            (11, 1, "amount", "2.50", 1),
            (11, 1, "amount", "2.50", 1),
            (12, 1, "colour", "red", 2),
            (13, 1, "id", "5", 3),
            (14, 42, "qty", "1", 4),
            (15, 2, "qty", "1,5", 5),
            (16, 2, "sold_at", "2024-02-30 00:00:00", 6),
            (17, 2, "sold_at", " 2024-02-28 10:00:00 ", 7),
            (18, 3, "region", None, 8),
            (19, 3, "region", "north", 8),
        ],
        "edit_id bigint, id bigint, column_name string, new_value string, seq bigint",
    )
    outcome = {r["edit_id"]: r["outcome"] for r in classify_edits(log, sales, ["id"]).collect()}
    assert outcome == {
        10: "superseded",
        11: "applied",
        12: "unknown_column",
        13: "key_column",
        14: "unknown_row",
        15: "bad_value",
        16: "bad_value",
        17: "applied",
        18: "superseded",
        19: "applied",
    }
    edited = {r["id"]: r for r in apply_edits(sales, log, ["id"]).collect()}
    assert edited[1]["amount"] == Decimal("2.50")
    assert edited[2]["qty"] == 3 and edited[2]["sold_at"] == dt.datetime(2024, 2, 28, 10, 0, 0)
    assert edited[3]["region"] == "north"


def test_row_select_after_edits(sales, sales_edits):
    edited = apply_edits(sales, sales_edits, ["id"])
    assert [r["amount"] for r in row_select(edited, ["id"], [1]).collect()] == [Decimal("12.00")]
    assert row_select(edited, ["id"], [1000]).count() == 0


def test_grid_view_composes(sales, sales_edits):
    page = grid_view(
        sales, ["id"], edits=sales_edits, filters=[filters.filter_number("amount", ">=", 0)],
        by=["region"], values=["amount"], sort=[("sum_amount", "desc")], page=1, size=2,
    )
    assert [(r["region"], r["sum_amount"], r["row_no"]) for r in page.collect()] == [
        ("east", Decimal("32.20"), 1), (None, Decimal("20.20"), 2)
    ]


def test_empty_table(spark):
    empty = spark.createDataFrame([], SALES_SCHEMA)
    assert grouping.group_tree(empty, ["region", "product"]).count() == 0
    assert paging.page_fetch(empty, ["id"], 1).count() == 0
    assert paging.page_assign(empty, ["id"]).count() == 0


rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", "B", "", None]), st.one_of(st.none(), st.integers(-50, 50))),
    max_size=40,
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, size=st.integers(1, 7), parts=st.integers(1, 5))
def test_paging_laws(spark, rows, size, parts):
    data = [(i, g, v) for i, (g, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "id bigint, g string, v int").repartition(parts)
    sort = [("v", "desc"), ("g", "asc")]
    expected = [r["id"] for r in paging.sort_rows(df, ["id"], sort).collect()]
    numbered = {r["id"]: (r["row_no"], r["page_no"]) for r in paging.page_assign(df, ["id"], size, sort).collect()}
    assert sorted(v[0] for v in numbered.values()) == list(range(1, len(data) + 1))
    pages = paging.last_page_number(len(data), size)
    fetched = []
    for p in range(1, pages + 1):
        page = paging.page_fetch(df, ["id"], p, size, sort).collect()
        fetched += [r["id"] for r in page]
        assert all(numbered[r["id"]] == (r["row_no"], p) for r in page)
    assert fetched == expected


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, parts=st.integers(1, 4))
def test_tree_laws(spark, rows, parts):
    data = [(i, g, h, v) for i, ((g, v), h) in enumerate(zip(rows, ["x", None, "y"] * 20))]
    df = spark.createDataFrame(data, "id bigint, g string, h string, v int").repartition(parts)
    tree = grouping.group_tree(df, ["g", "h"], ["v"]).collect()
    for parent in (r for r in tree if r["level"] == 1):
        kids = [r for r in tree if r["level"] == 2 and r["g"] == parent["g"]]
        assert sum(k["leaf_count"] for k in kids) == parent["leaf_count"]
        sums = [k["sum_v"] for k in kids if k["sum_v"] is not None]
        assert (sum(sums) if sums else None) == parent["sum_v"]
    no_edits = df.sparkSession.createDataFrame([], "id bigint, column_name string, new_value string, seq bigint")
    assert sorted(apply_edits(df, no_edits, ["id"]).collect()) == sorted(df.collect())


def test_filter_reaches_scan(spark, odd_dir):
    from gridlens.plans.tables import final_records

    plan = final_records(spark, odd_dir).where(F.col("query_id") == "x")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(query_id), EqualTo(query_id,x)]" in plan


def test_keys_present(spark):
    from gridlens.operators.joins import keys_present

    big = spark.createDataFrame([(i % 7,) for i in range(50)] + [(None,)], "k bigint")
    probe = spark.createDataFrame([(1,), (3,), (3,), (99,), (None,)], "k bigint")
    assert sorted(r["k"] for r in keys_present(big, probe, ["k"]).collect()) == [1, 3]


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(seed=st.integers(0, 10_000))
def test_bucketed_running_sum_matches_plain_running_sum(spark, seed):
    import random

    from gridlens.operators.sequence import bucketed_running_sum

    rng = random.Random(seed)
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    # Group "hot" holds most rows and spans many buckets; equal instants are common.
    rows = [
        ("hot" if rng.random() < 0.7 else rng.choice(["a", "b"]),
         base + dt.timedelta(minutes=rng.randint(0, 600)), rng.choice([-1, 1]), i)
        for i in range(120)
    ]
    df = spark.createDataFrame(rows, "g string, t timestamp, d int, i int")
    got = {r["i"]: r["running"] for r in bucketed_running_sum(df, ["g"], "t", ["i"], "d", 3_600_000_000).collect()}
    expected, totals = {}, {}
    for g, t, d, i in sorted(rows, key=lambda r: (r[0], r[1], r[3])):
        totals[g] = totals.get(g, 0) + d
        expected[i] = totals[g]
    assert got == expected


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(seed=st.integers(0, 10_000))
def test_consecutive_gaps_match_sorted_differences(spark, seed):
    import random

    from gridlens.operators.sequence import consecutive_gaps

    rng = random.Random(seed)
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    # Made-up runs: user "svc" is hot and skips whole days; equal instants occur.
    rows = [
        ("svc" if rng.random() < 0.6 else rng.choice(["ana", "bo"]),
         base + dt.timedelta(days=rng.choice([0, 0, 1, 4, 9]), seconds=rng.randint(0, 3) * 3600), f"q{i:03d}")
        for i in range(80)
    ]
    df = spark.createDataFrame(rows, "u string, t timestamp, q string")
    got = sorted((r["u"], r["gap_us"]) for r in consecutive_gaps(df, ["u"], "t", "q").collect())
    expected = []
    for u in {r[0] for r in rows}:
        times = sorted((t, q) for uu, t, q in rows if uu == u)
        expected += [(u, int((b[0] - a[0]).total_seconds()) * 1_000_000) for a, b in zip(times, times[1:])]
    assert got == sorted(expected)


def test_three_level_tree(sales):
    tree = grouping.group_tree(sales, ["region", "product", "active"], ["qty"]).collect()
    assert {r["level"] for r in tree} == {1, 2, 3}
    for level in (1, 2):
        for parent in (r for r in tree if r["level"] == level):
            keys = ["region", "product"][:level]
            kids = [r for r in tree if r["level"] == level + 1 and all(r[k] == parent[k] for k in keys)]
            assert sum(k["leaf_count"] for k in kids) == parent["leaf_count"]


def test_wall_clock_day_filter_ignores_the_session_time_zone(spark, sales):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        on_day = sales.where(filters.filter_date("sold_at", "on", "2024-01-01", wall_clock=True))
        assert ids(on_day) == [1, 2]
        between = sales.where(filters.filter_date("sold_at", "between", "2024-01-02", "2024-02-29", wall_clock=True))
        assert ids(between) == [3, 5]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_texts_of_a_block_share_their_lists_of_pieces():
    from gridlens.operators.text_index import listed_pieces

    every = "".join(map(chr, [*range(1, 0xD800), *range(0xE000, 0x110000)]))  # more letters than several texts can be numbered with
    for texts in (["abab", "b", "", "xab"], ["", "ab"], ["\0a", "a\0"], [every, "ab", *[""] * 20]):
        batch = pa.RecordBatch.from_pydict({"block": [7] * len(texts), "place": pa.array(range(5, 5 + len(texts)), pa.int32()), "text": texts})
        rows = [r for found in listed_pieces(iter([batch])) for r in found.to_pylist()]
        assert {(r["piece"], p) for r in rows for p in r["places"]} == {(t[i : i + 3], 5 + n) for n, t in enumerate(texts) for i in range(len(t))}
        assert len(texts) > 4 or len({r["piece"] for r in rows}) == len(rows)


def test_versions_that_differ_by_a_microsecond(spark, scratch_dir):
    from gridlens.operators.compare import compare_versions, save_version

    old = spark.sql("SELECT id, timestamp_micros(id) AS at, if(id = 3, NULL, 'x') AS name FROM range(50)")
    new = spark.sql("SELECT id, timestamp_micros(if(id = 7, 8, id)) AS at, if(id IN (3, 4), 'y', 'x') AS name FROM range(1, 51)")
    for name, rows in (("old", old), ("new", new)):
        save_version(rows, "id", f"{scratch_dir}/{name}")
    found = compare_versions(spark, f"{scratch_dir}/old", f"{scratch_dir}/new", "id").collect()
    assert sorted(map(tuple, found)) == [(0, "removed", []), (3, "changed", ["name"]), (4, "changed", ["name"]), (7, "changed", ["at"]), (50, "added", [])]


def test_indexed_search_equals_reading_every_text(spark, scratch_dir, monkeypatch):
    from gridlens.operators import text_index

    monkeypatch.setattr(text_index, "BLOCK_BITS", 2)  # several blocks
    texts = [None, "", "a", "AB", "abc", "xabcabcx", "ab\ncd", "ab cd", "GRÖSSE größe", "😀😀b", "50%", "5_%", "bcabc"] * 3
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "id long, text string, place string").repartition(2)
    text_index.save_text_index(rows, "text", f"{scratch_dir}/index")
    phrases = ["a", "AB", "abc", "abcabc", "b\nc", "b c", "Größe", "😀", "😀b", "%", "_%", "zzz", "bcab"]
    found = text_index.search_texts(spark, f"{scratch_dir}/index", "text", phrases)
    assert found.columns == ["id", "text", "place", "phrase"]
    expected = sorted((p, i) for p in phrases for i, t in enumerate(texts) if t and p.lower() in t.lower())
    assert sorted((r.phrase, r.id) for r in found.collect()) == expected
