"""Corpus operators against brute force, round trips and held-out rows, odd rows included. All texts are made up."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from pacewise.llm import bpe, decontaminate, language, lines, queries, repeats, sampling, sharding, simhash, topk, toxicity, warc
from tests.conftest import data_dir

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, row string, `id` int"
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
SHARED = "these fourteen words were copied from one page to another without any change at all"


def words(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices([a + b for a in "bdfgklmnprst" for b in ("an", "ok", "ir", "umo", "ela")], k=n))


ODD = [None, "", " ", "\n\n", "é" * 300, "a  b \n c\t\x1c d\x85", "word", words(1, 4000), words(2, 40), words(2, 40), words(3, 30) + " " + SHARED, SHARED + " " + words(4, 30), "the the the " * 40]


def table(spark, texts):
    rows = [(i, t, "en", f"site{i % 5}", len(t or ""), "x", i) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, SHARED, None, None, None, None, None)], SCHEMA)


@pytest.fixture(params=["rows", "empty"])
def docs(spark, request):
    full = table(spark, ODD)
    return full if request.param == "rows" else full.where("false")


def collected(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_bpe_equals_the_library_and_decodes_to_the_text(spark, docs):
    ranks = bpe.read_ranks(spark)
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = collected(docs)
    got = collected(bpe.decode(bpe.encode(docs, ranks), ranks))
    assert got.keys() == texts.keys()
    for i, r in got.items():
        assert r.token_ids == library.encode_ordinary(texts[i].text or "")
        assert bytes(r.decoded) == (texts[i].text or "").encode()


def test_bpe_tables_follow_edits(spark):
    vocabulary, rng = bpe.Vocabulary(bpe.read_ranks(spark)), random.Random(5)
    data = b"thetokenizationofsomelongword" * 3
    last = bpe.extend(vocabulary, [], data)
    for _ in range(300):
        start = rng.randint(0, len(data))
        end, new = min(len(data), start + rng.randint(0, 4)), bytes(rng.choices(b"theoning", k=rng.randint(0, 4)))
        data, last = bpe.replace(vocabulary, last, data, start, end, new)
        assert last == bpe.extend(vocabulary, [], data)


def groups(prints, max_bits):
    root = {p: p for p in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if ((a ^ b) & (2**64 - 1)).bit_count() <= max_bits:
                    root[a] = root[b] = min(root[a], root[b])
    return root


@pytest.mark.parametrize("crowd", [2000, 3])
@pytest.mark.parametrize("max_bits,equal", [(3, None), (4, None), (4, 3), (4, 5)])
def test_simhash_links_reach_what_all_pairs_reach(spark, crowd, max_bits, equal):
    rng = random.Random(max_bits)
    prints = {rng.getrandbits(64) - 2**63 for _ in range(12)}
    for p in list(prints):
        for _ in range(4):
            p ^= sum(1 << b for b in rng.sample(range(63), rng.randint(1, 4)))
            prints.add(p)
    links = simhash.links(spark.createDataFrame([(p,) for p in prints], "fingerprint bigint"), max_bits, crowd, equal)
    found = {r.node: r.root for r in simhash.connected_components(links).collect()}
    assert {p: found.get(p, p) for p in prints} == groups(sorted(prints), max_bits)


def test_keys_grow_with_the_number_of_fingerprints():
    sizes = [simhash.equal_segments(10**n, 4) for n in (0, 6, 7, 9, 12)]
    assert sizes == [2, 2, 3, 4, 5]


def test_near_duplicates_of_odd_rows(spark, docs):
    got = collected(simhash.near_duplicates(docs, 4, 4))
    assert len(got) == docs.count()
    if got:
        assert {got[i].component_id for i in range(4)} == {0} and got[9].component_id == 8 and got[7].component_id == 7


def test_boilerplate_goes_from_all_documents_but_the_first(spark, docs):
    menu = [f"own line {i}\nhome | about | contact\n" for i in range(6)]
    got = collected(lines.remove_boilerplate(table(spark, menu), 5))
    assert [got[i].text for i in range(6)] == [menu[0], *(f"own line {i}\n" for i in range(1, 6))]
    assert got[3].n_removed == 1 and got[3].row == "x"
    assert collected(lines.remove_boilerplate(table(spark, menu), 6))[3].n_removed == 0
    unchanged = lines.remove_boilerplate(docs, 5)
    assert {i: r.text for i, r in collected(unchanged).items()} == {i: r.text for i, r in collected(docs).items()}


def test_boilerplate_equals_a_plain_count(spark):
    rng = random.Random(9)
    pool = [f"shared line {i}" for i in range(60)] + ["", "  ", "é"]
    # Lines lie on 1 to 40 sites; some rows have no id or no site, and some rows repeat.
    texts = ["\n".join(rng.choices(pool, weights=range(1, 64), k=rng.randint(0, 12))) for _ in range(160)]
    rows = [(i if i % 9 else None, t, f"site{i % 40}" if i % 7 else None) for i, t in enumerate(texts)] + [(3, texts[3], "site3"), (3, "another text", "site3"), (None, texts[9], None)]
    sites, first = {}, {}
    for i, t, site in rows:
        for line in filter(str.strip, t.split("\n")):
            sites.setdefault(line, set()).update({site} - {None})
            first[line] = min(first.get(line, 10**9), 10**9 if i is None else i)
    for min_sites in (3, 12, 30):
        want = []
        for i, t, _ in rows:
            kept = [x for x in t.split("\n") if len(sites.get(x, ())) < min_sites or i == first[x]]
            want.append((str(i), "\n".join(kept), t.count("\n") + 1, t.count("\n") + 1 - len(kept)))
        got = lines.remove_boilerplate(spark.createDataFrame(rows, "doc_id bigint, text string, source string"), min_sites)
        assert sorted((str(r.doc_id), r.text, r.n_lines, r.n_removed) for r in got.collect()) == sorted(want)
    assert {len(s) >= 12 for s in sites.values()} == {True, False}


def test_decontamination_equals_a_plain_search(spark, docs):
    items = [(1, SHARED), (2, "WORD"), (3, None), (4, " .. "), (5, words(1, 4000)[900:1100])]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    split = decontaminate.words_of
    for pass_bytes in (1 << 20, 200):
        for i, r in collected(decontaminate.find_passages(docs, benchmark, pass_bytes=pass_bytes)).items():
            text = SHARED if i is None else ODD[i]
            own, hit, found = split(text), set(), set()
            for item, passage in items:
                p = split(passage)
                n = min(10, len(p))
                windows = {tuple(p[k : k + n]) for k in range(len(p) - n + 1)} if n else set()
                for k in range(len(own) - n + 1):
                    if tuple(own[k : k + n]) in windows:
                        hit |= set(range(k, k + n))
                        found.add(item)
            assert (r.n_words, r.n_hit, r["items"]) == (len(own), len(hit), sorted(found)), (i, pass_bytes)


@pytest.mark.parametrize("crowd", [1, 2, 1000])
def test_repeats_equal_a_plain_search(spark, docs, crowd):
    first = {}
    split = [(t or "").encode().split() for t in ODD]
    for i, w in enumerate(split):
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k : k + 13]), i)
    got = collected(repeats.remove_repeats(docs, crowd=crowd))
    assert got.keys() == collected(docs).keys()
    for i, w in enumerate(split if got else []):
        gone = {j for k in range(len(w) - 12) if first[tuple(w[k : k + 13])] < i for j in range(k, k + 13)}
        assert got[i].kept.encode() == b" ".join(x for j, x in enumerate(w) if j not in gone) and got[i].n_removed == len(gone)


def test_a_passage_repeated_within_few_documents_is_split_too(spark, monkeypatch):
    footer, compared, covered = "posted by a member", [], repeats._covered
    monkeypatch.setattr(repeats, "_covered", lambda stretches, window: compared.append(stretches) or covered(stretches, window))
    texts = [f"{SHARED} " + " ".join(f"{words(100 * i + k, 12)} {footer}" for k in range(60)) for i in range(3)]
    got = collected(repeats.remove_repeats(table(spark, texts), crowd=20))
    assert [got[i].n_removed for i in range(3)] == [0, len(SHARED.split()), len(SHARED.split())]
    sizes = compared[0].groupBy("run").agg(F.sum(F.size("ids")).alias("n")).collect()
    assert sizes and max(r.n for r in sizes) <= 20


def test_archives_round_trip_in_small_ranges(spark, scratch, docs):
    pages = docs.select(F.col("doc_id").alias("page_id"), F.lit("http://a.example/").alias("url"), F.col("text").alias("html"))
    warc.write_archives(pages, f"file://{scratch}/a")
    got = {r.record_id and int(r.record_id): r for r in warc.read_archives(spark, f"file://{scratch}/a", range_bytes=700).collect()}
    assert got.keys() == collected(docs).keys()
    if got:
        assert got[8].record_type == "revisit" and got[8].refers_to == "9" and got[8].payload_bytes == len(ODD[8])
        assert bytes(got[7].payload).decode() == ODD[7] and got[0].refers_to == "1" and got[1].record_type == "response"


def test_shards_are_even_whole_and_numbered(spark, docs):
    got = sharding.balanced_shards(docs, 3).collect()
    assert sorted(str(r.doc_id) for r in got) == sorted(map(str, collected(docs)))
    for s in {r.shard for r in got}:
        assert sorted(r.slot for r in got if r.shard == s) == list(range(sum(r.shard == s for r in got)))
    if got:
        assert len({r.shard for r in got if r.doc_id in (8, 9)}) == 1
    rng = random.Random(1)
    sizes = [rng.randint(1, 10_000) for _ in range(2000)]
    sums = np.bincount(sharding.karmarkar_karp(sizes, 7), sizes)
    assert sums.max() - sums.min() <= 10


def test_top_k_equals_scoring_all_rows(spark):
    rng = np.random.default_rng(3)
    vectors = [(i, v.tolist()) for i, v in enumerate(rng.integers(-90, 90, (400, 12)))] + [(400 + i, [9] * 12) for i in range(30)]
    df = spark.createDataFrame([*vectors, (900, None), (901, [None] * 12)], "vec_id bigint, vector array<bigint>")
    got = sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in topk.top_k(df, df.where("vec_id % 40 = 0"), 5).collect())
    want = []
    for q, v in vectors[::40]:
        best = sorted((-int(np.dot(v, w)), i) for i, w in vectors if i != q)[:5]
        want += [(q, n, i, -s) for n, (s, i) in enumerate(best, 1)]
    assert got == want
    assert topk.top_k(df.where("false"), df.where("false"), 5).count() == 0


def test_top_k_with_repeated_queries_and_rows(spark):
    rows = [(1, [2, 1]), (1, [2, 1]), (2, [3, 0]), (2, [3, 0]), (3, [1, 1]), (4, [0, 1]), (5, [1, 1])]
    df = spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>")
    got = [(r.query_id, r["rank"], r.vec_id, r.score) for r in topk.top_k(df, df.where("vec_id < 3"), 4).orderBy("query_id", "rank").collect()]
    assert got == [(1, 1, 2, 6), (1, 2, 2, 6), (1, 3, 3, 3), (1, 4, 5, 3), (2, 1, 1, 6), (2, 2, 1, 6), (2, 3, 3, 3), (2, 4, 5, 3)]


def test_the_impact_index_stops_before_the_last_postings():
    rng = np.random.default_rng(8)
    vectors = np.where(rng.random((3000, 40)) < 0.2, rng.integers(200, 1000, (3000, 40)), rng.integers(-3, 4, (3000, 40)))
    index = topk.ImpactIndex(vectors, levels=32)
    # A read of the last sheet would fail.
    index.sheets[-1] = (None, None)
    none = np.zeros(0, int)
    for q, rows, scores in index.search(vectors[:20], 5, (none, none)):
        exact = vectors @ vectors[q]
        assert len(rows) < 100 and sorted(scores)[-5:] == sorted(exact)[-5:]


def test_top_k_compares_vectors_of_one_length(spark):
    rng = np.random.default_rng(4)
    vectors = [(i, rng.integers(-9, 9, size).tolist()) for i, size in enumerate([0, 0, *[6, 3] * 20])]
    df = spark.createDataFrame(vectors, "vec_id bigint, vector array<bigint>").coalesce(1)
    got = sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in topk.top_k(df, df, 3).collect())
    want = []
    for q, v in vectors:
        best = sorted((-int(np.dot(v, w)), i) for i, w in vectors if i != q and len(w) == len(v))[:3]
        want += [(q, n, i, -s) for n, (s, i) in enumerate(best, 1)]
    assert got == want


def test_toxic_words_are_found_in_unseen_forms(spark, docs):
    sample = [(i % 2, words(i, 60) + (f" vexor{'aeiou'[i % 5]} vexor{'aeiou'[i % 3]}" if i % 2 else "") + " " + words(i + 999, 20)) for i in range(300)]
    model = toxicity.fit(sample)
    new = table(spark, [words(5000, 50) + " Vexorxyz, vexorq " + words(5001, 50), words(5002, 3000)])
    got = collected(toxicity.score_toxicity(new, model))
    text = new.first().text
    assert got[0].score > 0.7 > got[1].score and "Vexorxyz" in {text[s.start : s.stop].split(",")[0] for s in got[0].spans}
    scored = collected(toxicity.score_toxicity(docs, model))
    assert scored.keys() == collected(docs).keys() and all(0 <= r.score <= 1 for r in scored.values())
    assert toxicity.fit([]).score(np.zeros(1))[0] < 0.7


def test_toxic_documents_of_every_language_are_found(spark):
    folder = data_dir("sf0.1")
    docs, labels = (queries.read_table(spark, folder, t) for t in ("documents", "labels"))
    scored = queries.document_toxicity(spark, folder).where("held_out").join(labels, "doc_id").join(docs.select("doc_id", "lang"), "doc_id")
    found, flagged = {}, []
    for r in scored.select("lang", "toxic", "predicted").collect():
        (found.setdefault(r.lang, []) if r.toxic else flagged).append(r.predicted)
    assert np.mean(sum(found.values(), [])) >= 0.9 and all(np.mean(f) >= 0.8 for f in found.values())
    assert np.mean(flagged) <= 0.02


def test_samples_are_whole_without_ranking_all_rows(spark):
    rows = [(i, "ab"[i % 10 == 0], f"text {i}") for i in range(3000)] + [(None, "a", "x"), (5000, None, "x"), (5001, "c", ""), (5002, "d", "x" * 99)]
    docs = spark.createDataFrame(rows, "doc_id bigint, kind string, text string")
    got = sampling.labelled_sample(docs, "kind", rows_per_label=200, max_chars=50)
    assert sorted({k: sum(l == k for l, _ in got) for k in "abcd"}.items()) == [("a", 200), ("b", 200), ("c", 0), ("d", 0)]
    kinds = docs.select("doc_id", "kind")
    assert got == sampling.labelled_sample(docs.drop("kind"), "kind", rows_per_label=200, max_chars=50, labels=kinds)
    assert sampling.labelled_sample(docs.where("false"), "kind", 5, 50) == []


def test_stages_remove_rows_whose_ids_are_missing_or_repeated(spark, scratch, monkeypatch):
    spark.createDataFrame([(1, SHARED)], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    spark.createDataFrame([], "doc_id bigint, toxic int").write.parquet(f"{scratch}/labels.parquet")
    model = toxicity.fit([(i % 2, words(i, 60) + " vexora vexore" * (i % 2)) for i in range(300)])
    monkeypatch.setattr(corpus_pipeline, "fit_toxicity", lambda docs, labels: model)

    def left(stage, *rows):
        docs = spark.createDataFrame(rows, "doc_id bigint, text string")
        return sorted(stage(spark, docs, scratch).collect(), key=str)

    clean, copied = (7, words(70, 90)), words(71, 90)
    assert left(corpus_pipeline.drop_near_duplicates, (None, copied), (8, copied), (8, copied), (9, copied), clean) == [clean, (8, copied)]
    assert left(corpus_pipeline.drop_near_duplicates, (None, copied), (None, copied), clean) == [clean, (None, copied)]
    assert left(corpus_pipeline.drop_contaminated, (None, SHARED), (7, SHARED), clean) == [clean]
    assert left(corpus_pipeline.drop_toxic, (None, words(72, 50) + " vexora vexore"), clean) == [clean]


def test_the_pipeline_keeps_all_columns_until_the_last_stage(spark, scratch, monkeypatch):
    menu = "home | about | contact"
    texts = [f"{words(900 + i, 60)}\n{menu}" for i in range(12)] + [words(990, 50) + " vexora vexore", words(991, 30) + " " + SHARED, words(905, 60) + f"\n{menu}", None, ""]
    rows = [(i, t, f"site{i}", len(t or ""), i, i + 1, i + 2, f"k{i}") for i, t in enumerate(texts)]
    schema = "doc_id bigint, text string, source string, n_chars bigint, row_key int, n_lines int, n_removed int, `row` string"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, SHARED)], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    spark.createDataFrame([], "doc_id bigint, toxic int").write.parquet(f"{scratch}/labels.parquet")
    model = toxicity.fit([(i % 2, words(i, 60) + " vexora vexore" * (i % 2)) for i in range(300)])
    monkeypatch.setattr(corpus_pipeline, "fit_toxicity", lambda docs, labels: model)
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        assert docs.schema == spark.read.parquet(f"{scratch}/documents.parquet").schema, name
    left = {r.doc_id: r for r in docs.collect()}
    assert sorted(left) == [*range(12), 15]
    for i, r in left.items():
        text = texts[i].replace(f"\n{menu}", "") if 0 < i < 12 else texts[i]
        assert tuple(r) == (i, text, f"site{i}", text and len(text), i, i + 1, i + 2, f"k{i}")
    tokens = corpus_pipeline.run(spark, scratch)
    assert sorted(r.doc_id for r in tokens.collect()) == sorted(left)


def test_languages_of_held_out_texts(spark, docs):
    make = lambda seed, parts: " ".join("".join(random.Random(seed * 99 + k).choices(parts, k=3)) for k in range(40))
    parts = {"xa": ["ka", "lo", "mi", "tu"], "xb": ["sch", "er", "ung", "ein"]}
    model = language.fit([(lang, make(i, p)) for i in range(60) for lang, p in parts.items()])
    assert all(model.predict(make(i, p))[0] == lang for i in range(1000, 1030) for lang, p in parts.items())
    got = collected(language.identify_languages(docs, model))
    assert got.keys() == collected(docs).keys()
    assert not got or [got[i].lang_pred for i in range(4)] == ["und"] * 4 and got[5].lang_pred in parts


def test_rank_file_is_a_parameter(spark):
    assert bpe.read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))[b"a"] >= 0
