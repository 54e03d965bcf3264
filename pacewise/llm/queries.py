"""Corpus queries: each applies one operator to its whole table and returns digests of the result.

All take a Spark session and the folder that holds the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacewise.llm import bpe, decontaminate, language, lines, repeats, resampling, secret_scan, sharding, simhash, topk, toxicity, warc
from pacewise.llm.sampling import fold, labelled_sample
from pacewise.session import run_folder

SHARDS = 40
MIN_SITES = 10
TOXIC_SCORE = 0.7


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count, digest of the ids and digest of the decoded bytes of every document."""
    ranks = bpe.read_ranks(spark)
    encoded = bpe.encode(read_table(spark, sf_dir, "documents"), ranks)
    return bpe.decode(encoded, ranks).select(
        "doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"), bpe.ids_digest(F.col("token_ids")).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SimHash of every document over 4-word shingles, and its group at 4 differing bits or fewer."""
    groups = simhash.near_duplicates(read_table(spark, sf_dir, "documents"), words=4, max_bits=4)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def boilerplate_free_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Line counts of every document, and the digest of its text without lines that ten or more sites share."""
    cleaned = lines.remove_boilerplate(read_table(spark, sf_dir, "documents"), MIN_SITES)
    return cleaned.select("doc_id", F.col("n_lines").cast("bigint").alias("n_lines"), F.col("n_removed").cast("bigint").alias("n_removed"), F.sha2("text", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The predicted language of every document; one fold in five is never trained on.

    The model learns from up to 500 documents of each language, of at most 20,000 characters.
    """
    docs = read_table(spark, sf_dir, "documents")
    held_out = fold("doc_id", 5) == 0
    model = language.fit(labelled_sample(docs.where(~held_out), "lang", rows_per_label=500, max_chars=20_000))
    found = language.identify_languages(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of every document that lie inside a 10-word benchmark passage, and the items these belong to."""
    found = decontaminate.find_passages(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
    names = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"), F.sha2(names, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Writes all pages to WARC archives and lists the records read back from them."""
    folder = run_folder(spark, "warc")
    warc.write_archives(read_table(spark, sf_dir, "pages"), folder)
    return warc.read_archives(spark, folder).select(
        F.col("record_id").cast("bigint").alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("bigint").alias("refers_to")
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Word counts of every document, and the digest of what is left without 13-word passages of earlier documents."""
    cleaned = repeats.remove_repeats(read_table(spark, sf_dir, "documents"), window=13)
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """A model from up to 2,000 toxic and 2,000 clean labelled documents of at most 6,000 characters."""
    return toxicity.fit(labelled_sample(docs, "toxic", rows_per_label=2_000, max_chars=6_000, labels=labels))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The toxicity score of every document; one fold in three is never trained on."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = fold("doc_id", 3) == 1
    model = fit_toxicity(docs.where(~held_out), read_table(spark, sf_dir, "labels").where(~held_out))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"), F.size("spans").alias("n_spans"))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forty shards of nearly equal bytes, equal texts together."""
    placed = sharding.balanced_shards(read_table(spark, sf_dir, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five vectors with the highest integer inner product for every fiftieth vector."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    rows = read_table(spark, sf_dir, "embeddings").where(F.col("embedding").isNotNull() & F.forall("embedding", finite))
    vectors = rows.select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"))
    return topk.top_k(vectors, vectors.where("vec_id % 50 = 0"), k=5).select("query_id", "rank", "vec_id", "score")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document: how many of each known form, a digest of these, and all spans."""
    docs = read_table(spark, sf_dir, "documents")
    found = secret_scan.find_secrets(docs, secret_scan.fit(secret_scan.labelled_strings(docs)))
    of = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")
    known = secret_scan.KINDS[:3]
    return found.select("doc_id", *[F.size(of(k)).cast("bigint").alias(f"n_{k}") for k in known], F.sha2(written(of(*known)), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def benchmark_like_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Five percent of the documents, drawn by how much they read like the benchmark."""
    return resampling.resample(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"), percent=5)
