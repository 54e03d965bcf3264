"""The conversation trie, the secret scan and importance resampling against brute force. All texts and secrets are made up."""

from __future__ import annotations

import hashlib
import math
import random
import re
import string
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from pacewise.llm import queries, resampling, secret_scan
from pacewise.llm.conversation_trie import prefix_trie

TURNS = "conv_id bigint, turns array<struct<role:string,text:string>>, extra string"


def plain_trie(conversations):
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for i, turns in conversations:
        path = tuple((r or "", t or "") for r, t in (x or (None, None) for x in turns or []))
        for d in range(len(path) + 1):
            members[path[:d]].append(i)
            if d:
                children[path[: d - 1]].add(path[:d])
        ends[path].append(i)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children[node]
        leaves[node] = sum(leaves[c] for c in below) or 1
        saved[node] = sum(saved[c] for c in below) + (len(members[node]) - 1) * (len(node[-1][1].encode()) if node else 0)
    digest = lambda ids: hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()
    return sorted(
        (min(m), len(n), min(members[n[:-1]]) if n else -1, len(m), len(children[n]), leaves[n], saved[n], digest(ends[n])) for n, m in members.items()
    )


def trie_rows(df):
    return sorted((r.conv_id, r.depth, -1 if r.parent_conv_id is None else r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, r.ends_sha256) for r in df.collect())


@pytest.mark.parametrize("ranges,fan", [(1, 64), (7, 64), (40, 2)])
def test_trie_equals_a_plain_one(spark, ranges, fan):
    rng = random.Random(ranges)
    turn = lambda: (rng.choice(["user", "tool", None]), rng.choice(["a", "é", "", None, "long " * 50]))
    rows = [(i, [turn() for _ in range(rng.choice([0, 1, 2, 2, 3, 9]))]) for i in range(300)]
    # A third of all conversations are equal, one is long, and some have odd turns.
    rows += [(i, [("user", "hello"), ("tool", "hi")]) for i in range(300, 450)]
    rows += [(1000, [("user", "hello"), ("tool", "hi"), *[("user", str(k)) for k in range(200)]]), (1001, None), (1002, [None, ("user", "x")]), (-5, [("user", "hello")])]
    df = spark.createDataFrame([(i, t, "x") for i, t in [*rows, (None, [("user", "hello")])]], TURNS)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", str(ranges))
    try:
        assert trie_rows(prefix_trie(df, fan=fan)) == plain_trie(rows)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_trie_of_few_conversations(spark):
    df = spark.createDataFrame([(3, [], "x")], TURNS)
    assert trie_rows(prefix_trie(df)) == plain_trie([(3, [])])
    assert prefix_trie(df.where("false")).collect() == []


KNOWN = {
    "assign": re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII),
    "access": re.compile("AKIA[A-Z0-9]+"),
    "hex": re.compile("[0-9a-f]+"),
}


def plain_secrets(text):
    fits = {"assign": lambda m: len(m[2]) >= 12, "access": lambda m: len(m[0]) >= 18, "hex": lambda m: len(m[0]) >= 16}
    found = [(m.start(), list(KNOWN).index(k), m.end()) for k, p in KNOWN.items() for m in p.finditer(text or "") if fits[k](m)]
    return [(list(KNOWN)[k], a, b) for a, k, b in sorted(found)]


def test_known_secrets_equal_a_plain_search(spark):
    rng = random.Random(3)
    bits = ["password", "Token", "API_KEY", "apikey", "secret", ": ", "=", " = \"", "'", "AKIA", "ABCDEFGH12345678", "0123456789abcdef", "deadbeef", "short", "é😀", " ", "\n", "x" * 12]
    texts = ["".join(rng.choices(bits, k=rng.randint(1, 40))) for _ in range(400)]
    texts += [None, "", "token: password: abcdefghijklmnop", "token=x " * 3000 + "secret=" + "Ab1" * 9]
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id bigint, text string, spans int")
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in secret_scan.find_secrets(df, secret_scan.fit(df.where("false").select(F.lit(True).alias("secret"), F.col("text").alias("string")))).collect()}
    assert got == {i: plain_secrets(t) for i, t in enumerate(texts)}


def test_random_strings_are_told_from_identifiers(spark):
    rng = random.Random(4)
    syllables = [a + b for a in "bdfgklmnprst" for b in ("an", "ok", "ir", "umo", "ela")]
    secret = lambda: "".join(rng.choices(string.ascii_letters + string.digits, k=32))
    name = lambda: "_".join("".join(rng.choices(syllables, k=3)) for _ in range(4))
    samples = [(True, secret()) for _ in range(300)] + [(False, name()) for _ in range(3000)]
    model = secret_scan.fit(spark.createDataFrame(samples, "secret boolean, string string"))
    unseen = [(i, f"see {secret() if i % 2 else name()} there") for i in range(400)]
    got = secret_scan.find_secrets(spark.createDataFrame(unseen, "doc_id int, text string"), model).collect()
    right = sum((("random", 4, len(unseen[r.doc_id][1]) - 6) in map(tuple, r.spans)) == bool(r.doc_id % 2) for r in got)
    assert right >= 396


def split_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def features(text):
    w = split_words(text)
    return Counter(zlib.crc32(" ".join(w[i : i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(w) - n + 1))


def test_resampling_equals_a_plain_computation(spark):
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeé1", k=rng.randint(1, 6))) for _ in range(300)]
    make = lambda n: " ".join(rng.choices(words, k=n)).replace(" ", ", ", n // 3)
    texts = [make(rng.randint(0, 60)) for _ in range(500)] + [None, "", "The The " * 3000, "ÀB c"] + [words[0] * 2 + " same" * 30] * 5
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, rank string").repartition(5)
    target = [make(40) for _ in range(20)] + [None]
    got = {r.doc_id: tuple(r)[1:] for r in resampling.resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent=30).collect()}

    own = [features(t) for t in texts]
    s, t = sum(own, Counter()), sum(map(features, target), Counter())
    total_s, total_t = s.total(), t.total()
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (total_s + 10_000) / ((s[b] + 1) * (total_t + 10_000)))) for b in range(10_000)}
    want, order = {}, []
    for i, f in enumerate(own):
        weight = sum(gain[b] * n for b, n in f.items())
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        want[i] = (f.total(), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))))
        if len(split_words(texts[i])) >= 20:
            order.append((-want[i][2], i))
    ranks = {i: n for n, (_, i) in enumerate(sorted(order)[: 30 * len(order) // 100], 1)}
    assert got == {i: (*w, ranks.get(i)) for i, w in want.items()} and len(ranks) > 50


def test_resampling_of_odd_tables(spark):
    docs = spark.createDataFrame([(None, "a " * 30), (7, "b " * 30), (7, "b " * 30), (None, None)], "doc_id bigint, text string")
    none = spark.createDataFrame([], "text string")
    got = resampling.resample(docs, none, percent=100).collect()
    assert len(got) == 4 and sorted(r["rank"] for r in got if r["rank"]) == [1, 2, 3]
    assert resampling.resample(docs.where("false"), none, percent=5).collect() == []


def test_bit_planes_sum_large_counts_exactly():
    rng = np.random.default_rng(6)
    counts, gains = rng.integers(0, 100_000, (9, 130)), rng.integers(-9000, 9000, 130)
    planes = resampling.bit_planes(np.maximum(gains, 0)), resampling.bit_planes(np.maximum(-gains, 0))
    assert (resampling.summed_gains(counts, *planes) == counts @ gains).all()


def test_queries_return_digests_of_secrets(spark, scratch):
    rows = [(1, "token = abcdef0123456789 é", "en"), (2, None, None)]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string").write.parquet(f"{scratch}/documents.parquet")
    got = {r.doc_id: r for r in queries.document_secrets(spark, scratch).collect()}
    known = "assign:0:24,hex:8:24"
    assert (got[1].n_assign, got[1].n_access, got[1].n_hex, got[1].spans[: len(known)]) == (1, 0, 1, known)
    assert got[1].base_sha256 == hashlib.sha256(known.encode()).hexdigest() and got[2].base_sha256 == hashlib.sha256().hexdigest()
