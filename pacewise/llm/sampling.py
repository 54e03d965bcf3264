"""Bounded samples of labelled texts to fit small models on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from pacewise.session import ensure_checkpoint_dir


def fold(ids: str, folds: int) -> F.Column:
    """The cross-validation fold of a row: the CRC-32 of its id as text, modulo ``folds``."""
    return F.pmod(F.crc32(F.col(ids).cast("string")), F.lit(folds))


def _picked(rows: DataFrame, rows_per_label: int) -> DataFrame:
    """Up to ``rows_per_label`` rows ``(id, label, place)`` of each label: those with the smallest ``place``.

    ``place`` is spread evenly over 0 to 1, so a cut chosen by the number of
    rows leaves about twice as many as wanted, and only these are ranked. If
    rows repeat so often that a cut leaves too few, it is widened.
    """
    sizes = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    share = {label: 2 * rows_per_label / n for label, n in sizes.items()}
    while True:
        near = F.lit(False)
        for label, cut in share.items():
            near |= (F.col("label") == F.lit(label)) & (F.col("place") <= F.lit(float(cut)))
        few = rows.where(near)
        left = {r["label"]: r["count"] for r in few.groupBy("label").count().collect()}
        short = [label for label, n in sizes.items() if left.get(label, 0) < min(n, rows_per_label)]
        if not short:
            break
        share.update({label: 4 * share[label] for label in short})
    order = Window.partitionBy("label").orderBy("place", "id")
    return few.withColumn("n", F.row_number().over(order)).where(F.col("n") <= rows_per_label)


def labelled_sample(docs: DataFrame, label: str, rows_per_label: int, max_chars: int, labels: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text") -> list[tuple]:
    """Up to ``rows_per_label`` whole texts of each label, as ``(label, text)`` in a fixed order.

    ``label`` is a column of ``docs``, or of ``labels``, which has it by id. Rows
    are picked by a hash of their id, so every run picks the same. Only texts of
    1 to ``max_chars`` characters are eligible, which bounds what reaches the
    driver; there should be few labels. Ids are picked first, without their
    texts, and only the texts picked leave their tasks.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    fits = docs.where(F.length(text_col).between(1, max_chars))
    if labels is None:
        rows = fits.select(F.col(id_col).alias("id"), F.col(label).alias("label"))
    else:
        rows = fits.select(F.col(id_col).alias("id")).join(labels.select(F.col(id_col).alias("id"), F.col(label).alias("label")), "id")
    place = (F.xxhash64("id").cast("double") / float(1 << 64)) + 0.5
    rows = rows.where("id is not null and label is not null").distinct().withColumn("place", place).checkpoint()
    picked = F.broadcast(_picked(rows, rows_per_label).select(F.col("id").alias("picked_id"), F.col("label").alias("picked_label")).distinct())
    texts = fits.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(picked, F.col("id") == F.col("picked_id"))
    return [(r.picked_label, r.text) for r in texts.select("picked_label", "text", "id").orderBy(F.xxhash64("id"), "id", "picked_label", "text").collect()]
