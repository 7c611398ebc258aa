"""The filter audit, the page archive and the spelling variants against SQL and plain Python."""

import hashlib
import os
import random

import duckdb
import pytest
from pyspark.sql import functions as F

from txnflow.llm import filter_audit, queries, spelling, warc


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_filter_overlap_matches_sql(spark, data_dir, tables):
    folder = os.path.join(data_dir, tables)
    con = duckdb.connect()
    for name in ("documents", "labels"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    want = con.execute(filter_audit.FILTER_OVERLAP_SQL)
    columns = [c[0] for c in want.description]
    assert sorted(map(tuple, queries.filter_audit(spark, folder).select(columns).collect())) == sorted(want.fetchall())


def test_later_files_take_counts_back(spark, scratch):
    """The made-up text first belongs to document 9, then to 5, and at last to 2; a second run reads only new files."""
    labels = spark.createDataFrame([(9, 1, 0), (5, 0, 1)], "doc_id long, quality int, toxic int")
    want = {1: {("en", 1): 1}, 2: {("en", 17): 1, ("", 1): 1}, 3: {("en", 17): 3, ("", 17): 1, ("de", 1): 1}}
    for run, rows in enumerate([[(9, "a b", "en")], [(5, "a b", None)], [(7, "a b", "en"), (8, "a b", "en"), (2, "a b", "de")]], 1):
        spark.createDataFrame(rows, "doc_id long, text string, lang string").write.mode("append").parquet(f"{scratch}/documents")
        counters = filter_audit.update_audit(spark, f"{scratch}/documents", labels, f"{scratch}/audit").where("n > 0")
        assert {(r.part, r.fails): r.n for r in counters.groupBy("part", "fails").agg(F.sum("n").alias("n")).collect()} == want[run]
    assert len(os.listdir(f"{scratch}/audit/changes".removeprefix("file:"))) >= 3


@pytest.fixture(scope="module")
def pages(spark):
    """Made-up pages with copies, nulls, a repeated row and a URL with a line break."""
    long = "<p>é</p>" * 40
    rows = [(k, f"https://a.net/{k}", f"<p>{k}</p>" * (k % 40)) for k in range(300)]
    rows += [(900, "u", long), (901, None, long), (901, None, long), (899, "x\r\ny", long), (902, "u", None), (903, "u", ""), (None, "u", "short"), (904, "u", "short")]
    return spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, digest string")


def test_archive_round_trip(spark, scratch, pages):
    warc.write_warc(pages, scratch, shard_bytes=20_000, file_bytes=2_000)
    got = warc.read_warc(spark, scratch).collect()
    stored = {r.page_id: r.payload for r in got if r.record_type == "response"}
    want = [(r.page_id, (r.html or "").encode()) for r in pages.collect()]
    assert sorted(((r.page_id, bytes(stored[r.page_id if r.refers_to is None else r.refers_to])) for r in got), key=str) == sorted(want, key=str)
    assert all(r.payload_bytes == len(stored[r.refers_to or r.page_id]) and r.payload_digest == hashlib.sha256(stored[r.refers_to or r.page_id]).hexdigest() for r in got)
    assert {(r.page_id, r.refers_to) for r in got if r.record_type == "revisit"} == {(900, 899), (901, 899)}
    assert {r.url for r in got if r.page_id in (899, 901)} == {"x%0D%0Ay", None}


def test_archive_is_the_same_each_time(pages, scratch):
    runs = [warc.write_warc(pages.repartition(n), f"{scratch}/{n}", shard_bytes=20_000, file_bytes=2_000).collect() for n in (2, 5)]
    assert sorted(runs[0]) == sorted(runs[1]) and len(runs[0]) > 5
    assert not os.path.exists(f"{scratch}/2/temporary".removeprefix("file:"))


def test_damaged_archives_fail(spark, scratch, pages):
    file = warc.write_warc(pages, scratch).first().file
    path = f"{scratch}/{file}".removeprefix("file:")
    with open(path, "r+b") as f:
        f.truncate(os.path.getsize(path) - 5)
    with pytest.raises(Exception, match="ends within a record"):
        warc.read_warc(spark, scratch).collect()


def test_empty_tables(spark, scratch, pages):
    warc.write_warc(pages.limit(0), scratch)
    assert warc.read_warc(spark, scratch).count() == 0
    assert spelling.spelling_variants(spark.createDataFrame([(None,)], "word string")).count() == 0


def edits(word, letters):
    found = {word[:i] + x + word[i + d :] for i in range(len(word) + 1) for d in (0, 1) for x in ("", *letters)}
    return found - {word}


@pytest.mark.parametrize("tile", [3, 2_000])
def test_spelling_variants_match_plain_python(spark, tile):
    """Made-up words of few letters, so that many are near; frequencies rise by tens."""
    rnd, count = random.Random(3), {"bbbbbbbb": 400, "bbbbbbbé": 40, "bbbbbbéé": 4}
    for _ in range(60):
        word = "".join(rnd.choice("abé") for _ in range(rnd.randint(7, 9)))
        count[word] = rnd.choice([200, 400])
        for near in rnd.sample(sorted(edits(word, "abé")), 6):
            count.setdefault(near, rnd.choice([1, 2, 19, 20, 21]))
    table = spark.createDataFrame([*count.items(), (None, 5), ("short", 9)], "word string, n int").select(F.explode(F.array_repeat("word", F.col("n"))).alias("word"))
    count = {w: n for w, n in count.items() if len(w) >= 7 and n >= 2}
    near = {w: sorted(edits(w, "abé") & count.keys(), key=lambda x: (-count[x], x)) for w in count}
    form = {w: x[0] for w, x in near.items() if x and count[x[0]] >= 10 * count[w]}

    def root(w):
        return root(form[w]) if w in form else w

    want = {(w, form.get(w), root(w), n, len(near[w]), count.get(form.get(w))) for w, n in count.items()}
    got = spelling.spelling_variants(table, tile=tile).collect()
    assert set(map(tuple, got)) == want and len(got) == len(want) and any(form.get(f) for f in form.values())
