"""Archives, URL decisions and neighbours on small tables that the tests build."""

import gzip

import numpy as np
from pyspark.sql import functions as F

from haulkit.llm.neighbours import nearest
from haulkit.llm.url_rules import Rule, judge_urls
from haulkit.llm.warc import read_archives, read_entries, write_archives

PAGES = "page_id long, url string, html string, host string"


def records(data):
    return [e for e in read_entries(data) if e.problem is None]


def archive(tmp_path, spark, rows):
    path = str(tmp_path / "archives")
    write_archives(spark.createDataFrame(rows, PAGES).coalesce(1), path)
    return path, b"".join(p.read_bytes() for p in sorted((tmp_path / "archives").glob("part-*")))


ROWS = [(1, "http://a/1", "<p>é\r\n\r\nWARC/1.1\r\n</p>", "x"), (2, None, None, "x"), (3, "http://a/\r\n3", "", "x"),
        (4, "http://a/4", "same", "x"), (5, "http://a/5", "same", "x"), (None, "http://a/6", "other", "x")]


def test_pages_survive_a_round_trip(spark, tmp_path):
    path, _ = archive(tmp_path, spark, ROWS)
    read = read_archives(spark, path).collect()
    assert all(r["problem"] is None for r in read)
    found = {r["headers"].get("x-page-id"): (r["headers"]["warc-type"], r["payload"].decode(),
                                            r["headers"].get("x-refers-to-page")) for r in read}
    assert found == {"1": ("response", ROWS[0][2], None), "2": ("revisit", "", "3"), "3": ("response", "", None),
                     "4": ("revisit", "", "5"), "5": ("response", "same", None), None: ("response", "other", None)}


def test_records_after_damage_are_recovered(spark, tmp_path):
    """The archive is damaged here on purpose."""
    _, data = archive(tmp_path, spark, [(i, f"http://a/{i}", f"text {i} " * 20, "x") for i in range(6)])
    whole = records(data)
    assert len(whole) == 6
    broken = bytearray(data)
    broken[whole[1].end - 20] ^= 1  # a payload that no longer has its digest
    del broken[whole[3].start + 5:whole[3].end - 50]  # most of a record is lost
    entries = list(read_entries(bytes(broken)))
    assert [e.payload for e in entries if e.problem is None] == [whole[i].payload for i in (0, 2, 4, 5)]
    gaps = [(e.start, e.end) for e in entries if e.problem]
    assert gaps[0] == (whole[1].start, whole[1].end) and len(gaps) == 2
    assert sorted((e.start, e.end) for e in entries)[0][0] == 0 and entries[-1].end == len(broken)


def test_damaged_gzip_members_are_skipped(spark, tmp_path):
    """One member is damaged here on purpose."""
    _, data = archive(tmp_path, spark, [(i, "http://a/", f"text {i}", "x") for i in range(3)])
    members = [gzip.compress(data[e.start:e.end]) for e in records(data)]
    members[1] = members[1][:30] + b"\0\0\0\0" + members[1][34:]
    entries = list(read_entries(b"".join(members)))
    assert len([e for e in entries if e.problem is None]) == 2
    assert [(e.start, e.end) for e in entries if e.problem] == [(len(members[0]), len(members[0]) + len(members[1]))]


def test_archives_are_bounded_in_bytes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("haulkit.llm.warc.BYTES_PER_FILE", 10_000)
    rows = [(i, None, "x" * (4000 if i == 7 else i), "x") for i in range(20)]
    write_archives(spark.createDataFrame(rows, PAGES).coalesce(1), str(tmp_path / "small"))
    found = read_archives(spark, str(tmp_path / "small")).select("archive", F.octet_length("payload").alias("n")).collect()
    assert sorted(r["n"] for r in found) == sorted(len(r[2]) for r in rows)
    assert len({r["archive"] for r in found}) >= 10


def test_empty_archives(spark, tmp_path):
    path, _ = archive(tmp_path, spark, [])
    assert read_archives(spark, path).count() == 0


def test_blocks_reach_aliases_unless_one_is_allowed(spark):
    rules = (Rule("bad.org", "/", "block"), Rule("bad.org", "/fine/", "allow"), Rule("good.org", "/", "allow"))
    canonical = '<link href="{}" rel="canonical">'
    rows = [
        (1, "http://mirror.com/a", canonical.format("http://www.BAD.org/x"), "x"),
        (2, "http://other.com/a#part", '<meta http-equiv="refresh" content="0; url=http://mirror.com/a">', "x"),
        (3, "http://bad.org/fine/x?q", None, "x"),
        (4, "http://third.com/", canonical.format("http://bad.org/y"), "x"),
        (5, "http://good.org/1", canonical.format("http://third.com/"), "x"),
        (6, "http://notbad.org/", "", "x"), (7, None, None, "x"), (8, "no address", "", "x"), (8, "no address", "", "x"),
        (9, "http://bad.org", "", "x"),
    ]
    found = judge_urls(spark.createDataFrame(rows, PAGES), rules).collect()
    assert len(found) == len(rows)
    by_page = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in found}
    assert by_page == {
        1: ("mirror.com", "/a", None, "block"), 2: ("other.com", "/a", None, "block"),
        3: ("bad.org", "/fine/x", "bad.org/fine/", "allow"), 4: ("third.com", "/", None, "allow"),
        5: ("good.org", "/1", "good.org/", "allow"), 6: ("notbad.org", "/", None, "allow"), 7: ("", "", None, "allow"),
        8: ("", "", None, "allow"), 9: ("bad.org", "", None, "allow")}
    assert judge_urls(spark.createDataFrame([], PAGES), rules).count() == 0


def test_blocks_reach_aliases_however_links_are_written(spark):
    link = '<link rel="canonical" href="{}">'
    rows = [(1, "http://a.com/x/start", link.format("login.html"), "x"), (2, "http://a.com/x/login.html", link.format("?id=2&amp;k=1"), "x"),
            (3, "HTTP://A.com/x/login.html?id=2&k=1", link.format("http://BAD.org/"), "x"), (4, "http://a.com/X/start", "", "x")]
    found = judge_urls(spark.createDataFrame(rows, PAGES), (Rule("bad.org", "/", "block"),)).collect()
    assert {r["page_id"]: r["verdict"] for r in found} == {1: "block", 2: "block", 3: "block", 4: "allow"}


def test_neighbours_are_nearly_all_found_and_scored_exactly(spark):
    draw = np.random.default_rng(1)
    vectors = draw.standard_normal((3000, 24)) * draw.uniform(0.5, 1.5, (3000, 1))
    vectors[10] = vectors[11]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    rows += [(3001, None, 1), (3002, [0.0] * 24, 1), (3003, [None] + [1.0] * 23, 1), (3004, [float("nan")] * 24, 1), rows[0]]
    schema = "vec_id long, embedding array<double>, rank int"
    found = {}
    for r in nearest(spark.createDataFrame(rows, schema), "vec_id % 100 = 0", 10).collect():
        found.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    hits = 0
    for query in range(0, 3000, 100):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        got = sorted(found[query])
        assert [g[0] for g in got] == list(range(1, 11))
        assert np.allclose([g[2] for g in got], scores[[g[1] for g in got]])
        assert [(-g[2], g[1]) for g in got] == sorted((-g[2], g[1]) for g in got)
        hits += len({g[1] for g in got} & set(np.argsort(-scores)[:10].tolist()))
    assert hits / 300 >= 0.9
    few = nearest(spark.createDataFrame(rows[:4], schema), "vec_id = 0", 10).collect()
    assert len(few) == 3
    assert nearest(spark.createDataFrame([], schema), "vec_id = 0").count() == 0
