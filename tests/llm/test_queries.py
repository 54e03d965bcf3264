"""The corpus queries, column by column, against plain computations over small tables. All texts are made up."""

from __future__ import annotations

import base64
import hashlib
import math
import random
import re
import tempfile
import zlib

import numpy as np
import pytest
import tiktoken
import xxhash

from pacewise.llm import bpe, queries
from tests.conftest import data_dir
from tests.llm.test_corpus import PATTERN, SHARED, words

# Longer than any block in which an operator works through a text.
LONG = words(77, 1_100_000)
BASE = words(5, 400)
ITEMS = {3: SHARED, 20: "Seven, WORDS are fewer than a window!", 100: words(77, 500_100)[-200:], 7: None, 8: "..."}
TEXTS = [
    None, "", " \n ", "word", "WORD", "é ÀB\x1c c\x85d", BASE, BASE, BASE + " end", BASE.replace("ban", "Ban"), words(6, 300), f"{words(7, 50)} {SHARED} {words(8, 50)}",
    f"{SHARED.upper()}, {words(9, 30)}", "so seven words are fewer than a window here", LONG, f"{words(10, 20)} {LONG[5_000:6_000]} {words(11, 20)}", "the the the " * 60, *(words(i, 90) for i in range(100, 140)),
]
VECTORS = {i: [math.sin(i * k + k) for k in range(1, 9)] for i in range(120)} | {
    120: None, 121: [None] * 8, 122: [math.nan] + [1.0] * 7, 123: [math.inf] + [1.0] * 7, 124: [9.0] * 8, 125: [9.0] * 8, 150: [math.inf] * 8, 200: [-0.001] * 8,
}
PAGES = {1: "<p>one</p>", 2: "<p>é</p>", 5: "<p>one</p>", 9: None, 11: "", 12: "x" * 17_000_000, 13: "<p>one</p>", 14: "x" * 17_000_000}


def sha(text: str | bytes) -> str:
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


@pytest.fixture(scope="module")
def folder(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    tables = {
        "documents": ([(i, t, f"site{i}") for i, t in enumerate(TEXTS)], "doc_id bigint, text string, source string"),
        "benchmark": (list(ITEMS.items()), "item_id bigint, text string"),
        "embeddings": (list(VECTORS.items()), "vec_id bigint, embedding array<float>"),
        "pages": ([(i, f"http://a.example/{i}", h) for i, h in PAGES.items()], "page_id bigint, url string, html string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{out}/{name}.parquet")
    return out


def by_id(df) -> dict[int, tuple]:
    """Each row's values after the id."""
    rows = df.collect()
    found = {r[0]: tuple(r)[1:] for r in rows}
    assert len(found) == len(rows)
    return found


def test_token_digests(spark, folder):
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=bpe.read_ranks(spark), special_tokens={})
    want = {}
    for i, t in enumerate(TEXTS):
        ids = library.encode_ordinary(t or "")
        want[i] = (len(ids), sha(",".join(map(str, ids))), sha(t or ""))
    assert by_id(queries.token_digests(spark, folder)) == want


def plain_fingerprint(text: str | None) -> int:
    own = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(own[i : i + 4]) for i in range(max(1, len(own) - 3))] if own else []
    hashes = np.array([xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles], np.uint64)
    return sum(1 << b for b in range(64) if 2 * int(((hashes >> np.uint64(b)) & np.uint64(1)).sum()) > len(hashes))


def test_near_duplicate_groups(spark, folder):
    prints = [plain_fingerprint(t) for t in TEXTS]
    group = list(range(len(prints)))
    for _ in prints:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 4) for p in prints]
    assert by_id(queries.near_duplicate_groups(spark, folder)) == {i: (f"{p:016x}", group[i]) for i, p in enumerate(prints)}
    assert group[7] == group[9] == 6 and group[2] == 0


def test_lines_that_few_sites_share_stay(spark, folder):
    want = {i: (0 if t is None else t.count("\n") + 1, 0, t and sha(t)) for i, t in enumerate(TEXTS)}
    want[1] = (1, 0, sha(""))
    assert by_id(queries.boilerplate_free_lines(spark, folder)) == want


def test_benchmark_contamination(spark, folder):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), t or ""))
    windows: dict[tuple, set] = {}
    for item, text in ITEMS.items():
        own = split(text)
        for k in range(max(1, len(own) - 9) if own else 0):
            windows.setdefault(tuple(own[k : k + 10]), set()).add(item)
    want = {}
    for i, t in enumerate(TEXTS):
        own, hit, items = split(t), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(own) - size + 1):
                if found := windows.get(tuple(own[k : k + size])):
                    hit.update(range(k, k + size))
                    items |= found
        want[i] = (len(own), len(hit), len(items), sha(",".join(sorted(map(str, items)))), bool(hit))
    assert by_id(queries.benchmark_contamination(spark, folder)) == want
    assert [i for i, w in want.items() if w[4]] == [11, 12, 13, 14]


def test_archived_pages(spark, folder):
    last = {h or "": i for i, h in sorted(PAGES.items())}
    want = {}
    for i, html in PAGES.items():
        payload, first = (html or "").encode(), last[html or ""]
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        want[i] = (len(payload), digest, *(("response", None) if i == first else ("revisit", first)))
    assert by_id(queries.archived_pages(spark, folder)) == want


def test_repeated_passages(spark, folder):
    split = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in TEXTS]
    first: dict[tuple, int] = {}
    want = {}
    for i, own in enumerate(split):
        gone = set()
        for k in range(len(own) - 12):
            if first.setdefault(tuple(own[k : k + 13]), i) < i:
                gone.update(range(k, k + 13))
        want[i] = (len(own), len(gone), sha(" ".join(w for k, w in enumerate(own) if k not in gone)))
    assert by_id(queries.repeated_passages(spark, folder)) == want
    assert want[7][1] == 400 and want[15][1] > 200


def test_document_shards(spark, folder):
    rows = queries.document_shards(spark, folder).collect()
    assert sorted((r.doc_id, r.size, r.text_crc32, r.law, r.grown_shard) for r in rows) == [
        (i, len((t or "").encode()) + 16, zlib.crc32((t or "").encode()), "bytes", None) for i, t in enumerate(TEXTS)
    ]
    shards: dict[int, list] = {}
    for r in rows:
        shards.setdefault(r.shard, []).append(r)
    assert set(shards) <= set(range(40))
    for own in shards.values():
        assert sorted(r.slot for r in own) == list(range(len(own)))
    # One long text fills a shard; no other holds more than it must.
    assert sum(r.size for r in shards[next(r.shard for r in rows if r.doc_id == 14)]) == len(LONG) + 16


def test_nearest_vectors(spark, folder):
    whole = {}
    for i, v in VECTORS.items():
        if v and all(x is not None and math.isfinite(x) for x in v):
            whole[i] = [math.floor(256 * float(np.float32(x))) for x in v]
    want = []
    for q in (i for i in whole if i % 50 == 0):
        best = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:5]
        want += [(q, n, i, -s) for n, (s, i) in enumerate(best, 1)]
    got = queries.nearest_vectors(spark, folder)
    assert sorted(map(tuple, got.collect())) == sorted(want) and len(want) == 20


def test_languages_of_documents_never_trained_on(spark):
    source = {r.doc_id: r for r in queries.read_table(spark, data_dir("sf0.01"), "documents").collect()}
    got = {r.doc_id: r for r in queries.document_languages(spark, data_dir("sf0.01")).collect()}
    assert got.keys() == source.keys()
    right = []
    for i, r in got.items():
        assert r.held_out == (zlib.crc32(str(i).encode()) % 5 == 0) and 0 <= r.score <= 1
        letters = any(c.isalpha() for c in source[i].text or "")
        assert letters or r.lang_pred == "und"
        if r.held_out and letters and source[i].lang:
            right.append(r.lang_pred == source[i].lang)
    assert len(right) > 100 and np.mean(right) >= 0.97
