"""Archives, conversations and neighbours, on rows made up for the test."""

from __future__ import annotations

import gzip
import itertools
import json
import random

import numpy as np
import pytest

from gridlens.llm.chat import format_turns, read_turns, turns_from_lines, turns_from_table
from gridlens.llm.nearest import GROWTH, REACH, WIDTHS, SortedLines, nearest_neighbours
from gridlens.llm.warc import read_archives, write_archives


def test_archives_round_trip_at_any_split(spark, scratch_dir):
    html = ["é" * 80, None, "", "short", "short", "x" * 99, "x" * 99, "é" * 80, "<p>\r\n\r\nWARC/1.1</p>" * 9]
    pages = spark.createDataFrame([(i, "http://a.b/c d\n" if i else None, h) for i, h in enumerate(html)], "page_id long, url string, html string").repartition(3)
    files = write_archives(pages, f"{scratch_dir}/archives")
    for split in (97, 1000, 10**9):
        found = {int(r.record_id.split(":")[-1]): r for r in read_archives(files, split).collect()}
        assert sorted(found) == list(range(len(html)))
        assert {i for i, r in found.items() if r.record_type == "revisit"} == {7} and found[7].refers_to == "urn:page:0"
        assert [found[i].payload_bytes for i in found] == [len((html[i] or "").encode()) for i in found]
        assert all(found[i].payload.decode() == (h or "") for i, h in enumerate(html) if i != 7)


def test_false_magic_is_passed_over(spark, scratch_dir):
    path = f"{scratch_dir}/other.warc.gz"
    with open(path, "wb") as file:
        file.write(b"\x1f\x8b\x08junk" + gzip.compress(b"not a record") + gzip.compress(b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"))
    size = len(open(path, "rb").read())
    rows = read_archives(spark.createDataFrame([(path, size)], "path string, bytes long"), 16).collect()
    assert [(r.record_type, r.payload) for r in rows] == [("warcinfo", b"hi")]


def test_formatted_conversations_can_be_taken_apart(spark):
    pick = random.Random(0)
    parts = ["\\", "#", "###", "</turn>", "h", "t", "\n", "</", "turn>", "é", " "]
    texts = ["".join(pick.choices(parts, k=pick.randint(0, 12))) for _ in range(500)] + [None]
    rows = [(i // 3, i % 3 or None, "assistant" if i % 2 else None, t) for i, t in enumerate(texts)]
    made = format_turns(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    for r in made.withColumn("turns", read_turns("formatted")).collect():
        own = sorted((x for x in rows if x[0] == r.conv_id), key=lambda x: x[1] or 0)
        assert [tuple(t) for t in r.turns] == [(x[2] or "", x[3] or "") for x in own]
        assert len(r.loss_spans) == sum(x[2] == "assistant" for x in own)
        assert all(r.formatted[s.end :].startswith("</turn>\n") for s in r.loss_spans)


def test_layouts_are_told_by_their_fields(spark):
    said = [("user", "a"), ("assistant", "b")]
    lines = [
        {"messages": [{"role": "user", "content": "a"}, {"role": "assistant", "content": "b"}], "id": 3},
        {"conversations": [{"from": "human", "value": "a"}, {"from": "gpt", "value": "b"}]},
        {"prompt": "a", "response": "b"},
        {"instruction": "a", "output": "b", "text": "other"},
    ]
    rows = spark.createDataFrame([(i, json.dumps(x)) for i, x in enumerate([*lines, {"what": 1}])] + [(9, None), (10, "{")], "id long, line string")
    found = {r.id: r.turns and [tuple(t) for t in r.turns] for r in turns_from_lines(rows).collect()}
    assert found == {**dict.fromkeys(range(4), said), 4: None, 9: None, 10: None}
    table = spark.createDataFrame([(1, "a", "b")], "conv_id long, prompt string, response string")
    assert [tuple(r)[2:] for r in turns_from_table(table).orderBy("turn").collect()] == said
    with pytest.raises(ValueError, match="no known conversation layout"):
        turns_from_table(rows, "id")


def test_neighbours_against_all_distances(spark):
    random_ = np.random.default_rng(1)
    centers = random_.normal(size=(10, 32))
    vectors = [centers[i % 10] + random_.normal(size=32) / 2 for i in range(1500)]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(2000, None), (2001, [0.0] * 32), (2002, [float("nan")] * 32), (2003, [None] * 32)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr("*", "0 as rank")
    found: dict[int, list] = {}
    for r in nearest_neighbours(table, table.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    hits = 0
    for query, ids in found.items():
        distance = np.linalg.norm(np.array(vectors) - vectors[query], axis=1)
        hits += len(set(ids) & set(np.argsort(distance)[1:11].tolist()))
    assert len(found) == 30 and hits >= 0.9 * 300
    few = table.where("vec_id in (0, 50)")
    assert [(r.query_id, r.vec_id) for r in nearest_neighbours(few, few).orderBy("query_id").collect()] == [(0, 50), (50, 0)]
    assert nearest_neighbours(table.limit(0), table).count() == 0


def test_windows_hold_the_places_within_their_width():
    vectors = np.random.default_rng(4).normal(size=(300, 8))
    block = SortedLines(np.arange(300), vectors)
    center = vectors[7] @ block.lines
    widths = []
    for width, start, end in itertools.islice(block.windows(center), 1, WIDTHS + 4):
        widths.append(width)
        inside = np.abs(block.places - center[:, None]) <= width
        assert (np.array(end) - np.array(start)).tolist() == inside.sum(axis=1).tolist()
    assert np.allclose(widths, widths[0] * GROWTH ** np.arange(WIDTHS + 3))


def test_search_ends_at_the_first_width_that_reaches_the_nearest():
    """Against all distances, with copies of a vector, ids that occur twice and blocks smaller than the answer."""
    random_ = np.random.default_rng(5)
    vectors = random_.normal(size=(4, 16))[np.arange(600) % 4] + random_.normal(size=(600, 16)) / 3
    vectors[50:70] = vectors[50]
    ids = np.arange(600) // 2
    for n in (1, 5, 600):
        block = SortedLines(ids[:n], vectors[:n])
        for query in range(0, 100, 10):
            center = vectors[query] @ block.lines
            # the width from which on half of the lines have met a vector
            off = np.sort(np.abs(vectors[:n] @ block.lines - center), axis=1)[:, len(center) // 2 - 1]
            distance = np.where(ids[:n] == ids[query], np.inf, np.linalg.norm(vectors[:n] - vectors[query], axis=1))
            for width, *_ in itertools.islice(block.windows(center), 1, None):
                met = np.where(off <= width, distance, np.inf)
                best = np.lexsort((ids[:n], met))[:10]
                if np.isinf(distance[off > width]).all() or (n > 10 and met[best[-1]] * REACH <= width):
                    break
            best = best[np.isfinite(met[best])]
            found, away = block.search(ids[query], vectors[query], 10)
            assert found.tolist() == ids[best].tolist() and np.allclose(away, met[best])


def test_lines_with_more_fields_than_their_layout(spark):
    # Made-up chat lines.
    lines = {
        '{"messages": [{"role": "user", "content": "a"}, {"role": "assistant", "content": "b"}], "prompt": "x"}': [("user", "a"), ("assistant", "b")],
        '{"messages": [{"role": "user"}, {"role": "assistant", "content": "b"}]}': [("user", None), ("assistant", "b")],
        '{"prompt": "a", "response": "b", "input": ""}': [("user", "a"), ("assistant", "b")],
        '{"system": "s", "prompt": "a", "response": "b"}': [("system", "s"), ("user", "a"), ("assistant", "b")],
        '{"prompt": "a"}': None,
        "no object": None,
    }
    rows = turns_from_lines(spark.createDataFrame([(line,) for line in lines], "line string")).collect()
    assert {r.line: r.turns and [tuple(t) for t in r.turns] for r in rows} == lines
