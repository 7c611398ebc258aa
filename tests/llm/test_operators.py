"""Corpus operators against brute force, on small tables with nulls, empty texts, ties and repeated rows."""

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from txnflow.llm import byte_bpe, components, crf, language_id, line_quality, near_dedup, quality_rules, source_mix, substring_dedup, suffix_dedup, topk_search, url_filter
from txnflow.llm.queries import URL_RULES, vocabulary_path
from txnflow.llm.suffix_array import suffix_array
from txnflow.llm.textblocks import TextBlock

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_text(seed, n, letters="abcdefgh"):
    rnd = random.Random(seed)
    return " ".join("".join(rnd.choice(letters) for _ in range(rnd.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    a, b, c = made_up_text(1, 120), made_up_text(2, 60), made_up_text(3, 3_000)
    return [
        (5, a, "s1"), (2, b + "\n" + a, "s1"), (9, a, None), (9, a, None), (7, None, "s2"), (8, "", "s2"), (None, b, "s1"),
        (1, "  \t\n", "s3"), (3, c + " " + b, "s1"), (4, "é漢 🙂 x", "s3"), (6, b + " " + b, "s1"), (10, a.replace(" ", "\n", 9), "s1"),
    ]


def test_substring_removal_matches_brute_force(documents, rows):
    got = substring_dedup.remove_repeated_passages(documents(rows)).collect()
    words = [(i if i is not None else 1 << 62, WORD.findall(t or "")) for i, t, _ in rows]
    want = []
    for k, (i, own) in enumerate(words):
        gone = set()
        for p in range(len(own) - 19):
            window = own[p : p + 20]
            earlier = any(own[q : q + 20] == window for q in range(p)) or any(
                j < i and other[q : q + 20] == window for j, other in words for q in range(len(other) - 19)
            )
            gone |= set(range(p, p + 20)) if earlier else set()
        want.append((rows[k][0], len(own), len(gone), [w for x, w in enumerate(own) if x not in gone]))
    assert sorted(((r.doc_id, r.n_words, r.n_removed, WORD.findall(r.text)) for r in got), key=str) == sorted(want, key=str)


def test_byte_removal_matches_brute_force(documents, rows):
    got = suffix_dedup.remove_repeated_bytes(documents(rows)).collect()
    texts = [(i if i is not None else 1 << 62, (t or "").encode()) for i, t, _ in rows]
    want = []
    for k, (i, own) in enumerate(texts):
        gone = bytearray(len(own))
        for p in range(len(own) - 49):
            if any(j < i and own[p : p + 50] in other for j, other in texts):
                gone[p : p + 50] = b"\1" * 50
        want.append((rows[k][0], len(own), sum(gone), len(re.findall(b"\1+", bytes(gone))), bytes(b for b, g in zip(own, gone) if not g)))
    assert sorted(((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got), key=str) == sorted(want, key=str)


def test_suffix_array_matches_sorting():
    rnd = random.Random(5)
    for _ in range(500):
        text = [rnd.randint(1, rnd.choice([1, 2, 4])) for _ in range(rnd.randrange(60))]
        assert suffix_array(np.array(text, int)).tolist() == sorted(range(len(text)), key=lambda i: text[i:])


def test_equal_and_contained_stretches_are_not_sorted_again(monkeypatch):
    sizes = []
    monkeypatch.setattr(suffix_dedup, "suffix_array", lambda text: sizes.append(len(text)) or suffix_array(text))
    rnd = random.Random(6)
    long, other = (bytes(rnd.choices(b"abcdef", k=80)) for _ in range(2))
    stretches, ids = [long, long, long[10:75], long, other], [9, 7, 3, 8, 5]
    found = np.zeros(31 * len(ids), np.int64)
    sorter = suffix_dedup._Sorter(found)
    sorter.add(stretches[:2], ids[:2], [0, 31])
    assert set(found[:62]) == {7}
    sorter.add(stretches, ids, [31 * k for k in range(len(ids))])
    sorter.sort()
    assert sizes == [len(long) + len(other) + 2]
    for k, text in enumerate(stretches):
        windows = [text[p : p + 50] for p in range(len(text) - 49)]
        assert found[31 * k :][: len(windows)].tolist() == [min(i for t, i in zip(stretches, ids) if w in t) for w in windows]


def test_near_duplicates(documents, rows):
    edited = rows[0][1].split()
    edited[50] = "changed"
    got = near_dedup.near_duplicates(documents([*rows, (20, " ".join(edited), "s1"), (21, "two words", None), (22, "two  words", None)]))
    classes = {(r.doc_id, r.class_id) for r in got.collect()}
    assert got.count() == len(rows) + 3
    assert {(5, 5), (9, 5), (10, 5), (20, 5), (21, 21), (22, 21), (7, 7), (8, 8), (1, 1), (3, 3)} <= classes
    kept = near_dedup.drop_near_duplicates(documents(rows))
    assert {r.doc_id for r in kept.collect()} >= {5, 2, 7, 8, 3} and not kept.where("doc_id in (9, 10)").count()


def test_signatures_agree_as_often_as_texts_do():
    words = made_up_text(4, 800).split()
    texts = [" ".join(words), " ".join(words[:-160]), " ".join(words * 2)]
    cells, of = near_dedup._cells(TextBlock(pa.array(texts)))
    signed = near_dedup.signatures(cells, of, 3)
    assert (signed[0] == signed[1]).mean() == pytest.approx(0.8, abs=0.1)
    assert (signed[0] == signed[2]).mean() == pytest.approx(0.5, abs=0.12)


def test_connected_components(spark):
    rnd = random.Random(1)
    edges = [(rnd.randrange(300), rnd.randrange(300)) for _ in range(170)] + [(1000, k) for k in range(1001, 1060)] + [(None, 3), (5, 5)]
    parent = {x: x for e in edges for x in e if x is not None}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        if a is not None and b is not None:
            a, b = sorted((root(a), root(b)))
            parent[b] = a
    got = {r.node: r.root for r in components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {x: root(x) for x in parent if root(x) != x}


def test_quality_counts_and_verdicts(documents, rows):
    noisy = " ".join(w + "$$$" for w in made_up_text(8, 80).split())
    many = [(100 + k, made_up_text(100 + k, 80), "s1") for k in range(20)]
    docs = documents([*rows, *many, (50, noisy, "s1")]).withColumn("lang", F.lit(None).cast("string"))
    got = {r.doc_id: r for r in quality_rules.apply_quality_rules(docs).collect()}
    assert len(got) == len(many) + len(rows)
    assert not got[50].kept and got[50].n_symbols == 240 and not got[50].base_failed
    assert all(got[i].kept for i, _, _ in many)
    assert got[7].base_failed and got[7].n_words == 0 and got[4].word_chars == 4
    assert got[6].n_repeat_words == 120 and got[6].base_failed


def test_url_rules(spark):
    urls = ["http://a.example.net/en/1", "https://EXAMPLE.net/de/", "http://x.example.com/de/", "http://b.org/fr/?q", "http://b.org/f", "ftp://net", None, "net/", "x://net/#/", "http://notexample.com/de/"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls + urls[:1])], "page_id int, url string, rule string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.filter_urls(pages, spark.sql(URL_RULES)).collect()}
    assert [got[i][2:] for i in range(11)] == [
        ("example.net/en/", "allow"), ("net/", "block"), ("example.com/de/", "block"), ("org/fr/", "allow"), (None, "allow"), (None, "allow"),
        (None, "allow"), (None, "allow"), ("net/", "block"), (None, "allow"), ("example.net/en/", "allow"),
    ]
    assert got[6][:2] == got[7][:2] == ("", "") and got[1][:2] == ("example.net", "/de/")
    assert url_filter.filter_urls(pages.limit(0), spark.sql(URL_RULES)).count() == 0
    assert url_filter.filter_urls(pages, spark.sql(URL_RULES).limit(0)).where("verdict = 'allow'").count() == 11


def test_mix_meets_targets(documents):
    docs = [(k, made_up_text(k, 5 + k % 40), f"s{k % 3}" if k % 7 else None) for k in range(900)] + [(1000, None, "empty"), (0, "", "empty")]
    mixed = source_mix.mix_sources(documents(docs))
    rows = mixed.collect()
    assert len(rows) == len(docs) and all(r.taken % max(1, r["size"]) == 0 and r.taken <= 2 * r["size"] for r in rows)
    total = sum(r["size"] for r in rows)
    targets = {r.source: r.target for r in rows}
    assert sum(targets.values()) == pytest.approx(1.5 * total)
    for source, target in targets.items():
        assert abs(sum(r.taken for r in rows if r.source == source) - target) <= 25
    assert sorted(map(str, rows)) == sorted(map(str, source_mix.mix_sources(documents(docs)).collect()))


def test_tokens_match_reference_library_and_decode_exactly(documents, rows):
    import tiktoken

    vocabulary = byte_bpe.read_ranks(vocabulary_path(os.environ["TOKENIZER_DIR"]))
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks={t: i for i, t in enumerate(vocabulary)}, special_tokens={})
    odd = [(30, "it's  2024\r\n\t <|endoftext|> ", None), (31, "x" * 30_000, None), (32, "\0\x1c\x85 \u2028naïve", None)]
    docs = documents(rows + odd).select("text", byte_bpe.encode_texts(F.col("text"), vocabulary).alias("ids"))
    for r in docs.withColumn("back", byte_bpe.decode_ids(F.col("ids"), vocabulary)).collect():
        assert r.ids == library.encode_ordinary(r.text or "") and bytes(r.back) == (r.text or "").encode()


def test_top_k_matches_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.integers(-5, 6, (400, 8))
    vectors[50:90] = vectors[50]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(500, None), (501, [1, None]), (502, [3]), (None, [1] * 8)]
    table = spark.createDataFrame(rows, "id long, vector array<long>").where("vector is null or forall(vector, x -> x is not null)")
    got = topk_search.top_k(table.where("id % 20 == 0"), table, k=7).collect()
    full = {i: np.pad(v, (0, 8 - len(v))) for i, v in rows if i is not None and v and None not in v}
    want = [(q, n + 1, i, -s) for q in full if q % 20 == 0 for n, (s, i) in enumerate(sorted((-int(full[q] @ v), i) for i, v in full.items() if i != q)[:7])]
    assert sorted(map(tuple, got)) == sorted(want)


def test_top_k_scores_each_pair_once_at_most(monkeypatch):
    """Evenly spread vectors need every score, but only once; few strong dimensions let queries leave early."""
    rng, scored, best = np.random.default_rng(5), [], topk_search._best
    monkeypatch.setattr(topk_search, "_best", lambda found, rows, scores, k: scored.append(len(rows)) or best(found, rows, scores, k))
    ids, even, strong = np.arange(3_000), rng.integers(-20, 21, (3_000, 16)), np.zeros((3_000, 16), np.int64)
    strong[:, 0] = rng.permutation(3_000) - 1_500
    for own, most in ((even, 1.0), (strong, 0.2)):
        scored.clear()
        for query, (rows, scores) in enumerate(topk_search.threshold_search(own[:300], ids[:300], own, ids, 5)):
            want = sorted((-int(own[query] @ v), i) for i, v in enumerate(own) if i != query)[:5] if query < 20 else None
            assert want is None or list(zip((-scores).tolist(), rows.tolist())) == want
        assert sum(scored) <= most * 300 * 2_999


def test_marginals_match_enumeration():
    rng = np.random.default_rng(0)
    model = crf.Crf([0, 1, 2], rng.normal(size=(10, 3)).astype(np.float32), rng.dirichlet(np.ones(3), 3))
    features, bounds = rng.integers(0, 10, (74, 2)), np.array([0, 4, 4, 74])
    got = model.marginals(features, bounds)
    for low, high in ((0, 4), (4, 74)):
        likely = np.exp(model.weights[features[low:high]].sum(1).astype(float))
        forward, backward = [np.full(3, 1 / 3) @ model.transitions * likely[0]], [np.ones(3)]
        for x in likely[1:]:
            forward.append(forward[-1] @ model.transitions * x)
        for x in likely[:0:-1]:
            backward.append(model.transitions @ (x * backward[-1]))
        want = np.array(forward) * np.array(backward[::-1])
        assert np.allclose(got[low:high], want / want.sum(1, keepdims=True), atol=1e-6)


def test_models_on_held_out_documents(spark):
    """Two made-up languages with letters of their own; bad documents shout."""
    rows = []
    for k in range(500):
        text = "\n".join(made_up_text(k * 9 + j, 12, "abcde" if k % 2 else "vwxyz") for j in range(4))
        rows.append((k, text.upper().replace(" ", "!! ") if k % 5 == 0 else text, "aa" if k % 2 else "zz", int(k % 5 != 0)))
    docs = spark.createDataFrame([*rows, (900, None, "aa", 1), (901, "123 !?", "zz", None)], "doc_id long, text string, lang string, label int")
    language = language_id.identify_language(F.col("text"), language_id.train_language_model(docs, rows=300))
    quality = line_quality.quality_score(F.col("text"), line_quality.train_quality_model(docs, docs.select("doc_id", "label"), rows=300))
    got = docs.select("*", crf.held_out(F.col("doc_id")).alias("held_out"), language.alias("found"), quality.alias("score")).collect()
    test = [r for r in got if r.held_out and r.doc_id < 900]
    assert len(test) > 50
    assert np.mean([r.found.language == r.lang for r in test]) > 0.98
    assert np.mean([(r.score > 0.5) == r.label for r in test]) > 0.95
    assert {r.found.language for r in got if r.doc_id >= 900} == {"und"} and all(0 <= r.score <= 1 for r in got)
    none = docs.limit(0)
    language = language_id.identify_language(F.col("text"), language_id.train_language_model(none))
    quality = line_quality.quality_score(F.col("text"), line_quality.train_quality_model(none, none.select("doc_id", "label")))
    assert {tuple(r) for r in docs.where("doc_id in (1, 900)").select(language["language"], quality).collect()} == {(None, 0.5), ("und", 0.5)}


def test_empty_tables(documents):
    none = documents([]).withColumn("lang", F.lit("en"))
    for operator in (substring_dedup.remove_repeated_passages, suffix_dedup.remove_repeated_bytes, near_dedup.near_duplicates, near_dedup.drop_near_duplicates,
                     source_mix.mix_sources, quality_rules.apply_quality_rules):
        assert operator(none).count() == 0


def chained_texts():
    """Cells of texts that share a bucket: 1 is like 2 and 3 like 4 only; 5 is only like 2, and 6 like none."""
    rng = np.random.default_rng(5)
    base, other, own = (rng.integers(0, 2**32, 100, np.uint32) for _ in range(3))
    texts = {1: base, 3: other, 4: other[:90], 6: own}
    texts[2] = np.concatenate([base[:90], own[:10]])
    texts[5] = np.concatenate([base[:80], own[:20]])
    return texts


def test_links_join_what_all_pairs_would_join():
    texts = list(chained_texts().values())
    parent = list(range(len(texts)))
    for i, j in near_dedup._links(texts, np.ones(len(texts), bool), 0.7):
        x, y = set(texts[i].tolist()), set(texts[j].tolist())
        assert len(x & y) >= 0.7 * len(x | y)
        parent = [parent[i] if p == parent[j] else p for p in parent]
    pairs = [(i, j) for i in range(6) for j in range(i) if len(np.intersect1d(texts[i], texts[j])) >= 0.7 * len(np.union1d(texts[i], texts[j]))]
    assert pairs and all(parent[i] == parent[j] for i, j in pairs) and len(set(parent)) == 3


@pytest.mark.parametrize("tile_cells", [250, 1 << 24])
def test_large_buckets_lose_no_link(spark, tile_cells):
    """Forty texts, each like only one other, share a bucket; small tiles part most of them at first."""
    rng = np.random.default_rng(6)
    texts = [rng.integers(0, 2**32, 50, np.uint32) for _ in range(20)]
    rows = [(k, [7], 50, texts[k % 20].tobytes()) for k in range(40)]
    signed = spark.createDataFrame(rows, "kind long, bands array<long>, size long, cells binary")
    assert {(r.root, r.node) for r in near_dedup._classes(signed, 0.8, tile_cells).collect()} == {(k, k + 20) for k in range(20)}


def test_similarity_near_the_limit_is_exact(documents):
    """Texts of 200 words whose ends differ: 20 words leave a similarity of 0.81, and 24 words one of 0.78."""
    rows = []
    for k in range(40):
        words = made_up_text(5_000 + k, 200).split()
        end = made_up_text(6_000 + k, 20 if k < 20 else 24).split()
        rows += [(k, " ".join(words), None), (k + 100, " ".join(words[: -len(end)] + end), None)]
    got = {r.doc_id: r.class_id for r in near_dedup.near_duplicates(documents(rows)).collect()}
    assert got == {i: i - 100 if 100 <= i < 120 else i for i, _, _ in rows}


def test_one_row_of_each_class_stays(documents):
    """Different texts without an id or with the same id all stay, and a repeated row stays once."""
    a, b, c, d, e = (made_up_text(700 + k, 60) for k in range(5))
    rows = [(None, a, "s"), (None, b, "s"), (None, b, "s"), (1, c, "s"), (1, d, "s"), (2, e, "s"), (2, e, "s"), (3, e, "s"), (4, "", "s"), (5, "", "s"), (5, "", "s")]
    kept = near_dedup.drop_near_duplicates(documents(rows)).collect()
    assert sorted(((r.doc_id, r.text) for r in kept), key=str) == sorted([(None, a), (None, b), (1, c), (1, d), (2, e), (4, ""), (5, "")], key=str)


def test_junk_copied_to_a_third_of_a_group_fails(documents):
    """The made-up junk page repeats one line; only other groups and distinct texts show that it is unusual."""
    line = made_up_text(900, 4)
    junk = "\n".join([made_up_text(901, 60), *[line] * 3])
    good = [(k, made_up_text(1_000 + k, 80), "s1" if k < 40 else "s2") for k in range(100)]
    docs = documents([*good, *[(200 + k, junk, "s1") for k in range(20)]]).withColumn("lang", F.lit("en"))
    got = {r.doc_id: r for r in quality_rules.apply_quality_rules(docs).collect()}
    assert all(got[i].kept == (i < 200) for i in got) and not got[200].base_failed
