"""Language identification from averaged subword embeddings.

A text is the average of the embeddings of its subwords: the runs of 2 to 4
bytes of its lower-cased words, edges included, hashed into a fixed number of
buckets. A linear softmax on top gives the languages' probabilities. Both are
trained together by stochastic gradient descent on a bounded sample. A part of
it is held back to calibrate the probabilities with a temperature, and to find
the score below which a prediction should be rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 13
UNKNOWN = "und"
# ASCII other than letters parts words.
_LETTERS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def subword_counts(text: str, block: int = 1 << 20) -> np.ndarray:
    """How often each bucket's subwords occur in the whole text."""
    data = np.frombuffer(b" " + b" ".join(text.lower().encode().translate(_LETTERS).split()) + b" ", np.uint8)
    counts = np.zeros(BUCKETS, np.int64)
    for at in range(0, len(data), block):
        # Blocks overlap by three bytes, so each subword that starts in a block is whole.
        part = data[at : at + block + 3].astype(np.uint32)
        inside = part != 32
        code = part
        for n in (2, 3, 4):
            starts = min(block, len(part) - n + 1)
            if starts <= 0:
                break
            code = code[:starts] | part[n - 1 : n - 1 + starts] << np.uint32(8 * (n - 1))
            hashed = (code * np.uint32(2654435761)) >> np.uint32(19)
            if n > 2:
                # No subword reaches across a space.
                within = inside[1 : 1 + starts] if n == 3 else within[:starts] & inside[2 : 2 + starts]
                hashed = hashed[within]
            counts += np.bincount(hashed, minlength=BUCKETS)
    return counts


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # the embeddings times the softmax layer: bucket by language
    bias: np.ndarray
    temperature: float = 1.0
    reject_below: float = 0.0

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its calibrated probability; ``und`` and 0 without any letter."""
        if not self.languages or not has_letter(text):
            return UNKNOWN, 0.0
        counts = subword_counts(text)
        logits = (counts @ self.weights / max(1, counts.sum()) + self.bias) / self.temperature
        p = np.exp(logits - logits.max())
        best = int(p.argmax())
        return self.languages[best], float(p[best] / p.sum())


def fit(sample: list[tuple[str, str]], dimensions: int = 16, rounds: int = 30, accuracy: float = 0.99, seed: int = 7) -> LanguageModel:
    """Train on ``(language, text)`` rows. ``accuracy`` is what predictions above the rejection score should reach."""
    sample = [(lang, text) for lang, text in sample if has_letter(text)]
    languages = sorted({lang for lang, _ in sample})
    if len(languages) < 2:
        return LanguageModel(languages, np.zeros((BUCKETS, len(languages))), np.zeros(len(languages)))
    target = np.array([languages.index(lang) for lang, _ in sample])
    inputs = np.stack([(c := subword_counts(text).astype(np.float32)) / max(1, c.sum()) for _, text in sample])
    rng = np.random.default_rng(seed)
    held = np.arange(len(sample)) % 5 == 0
    train = np.flatnonzero(~held)
    embed = rng.normal(0, 0.1, (BUCKETS, dimensions)).astype(np.float32)
    layer, bias = rng.normal(0, 0.1, (dimensions, len(languages))).astype(np.float32), np.zeros(len(languages), np.float32)
    # Averages over many subwords are small, so the embeddings take large steps.
    for rate in np.linspace(1, 0.05, rounds):
        rng.shuffle(train)
        for at in range(0, len(train), 32):
            rows = train[at : at + 32]
            x = inputs[rows]
            hidden = x @ embed
            p = np.exp((z := hidden @ layer + bias) - z.max(axis=1, keepdims=True))
            p /= p.sum(axis=1, keepdims=True)
            p[np.arange(len(rows)), target[rows]] -= 1
            p /= len(rows)
            step = x.T @ (p @ layer.T)
            layer -= rate * hidden.T @ p
            bias -= 0.1 * rate * p.sum(axis=0)
            embed -= 50 * rate * step
    weights = (embed @ layer).astype(np.float64)
    logits, truth = inputs[held] @ weights + bias, target[held]

    def probabilities(t: float) -> np.ndarray:
        p = np.exp((logits - logits.max(axis=1, keepdims=True)) / t)
        return p / p.sum(axis=1, keepdims=True)

    loss = lambda t: -np.log(probabilities(t)[np.arange(len(truth)), truth] + 1e-12).mean()
    temperature = min(np.geomspace(0.2, 5, 33), key=loss)
    p = probabilities(temperature)
    score, right = p.max(axis=1), p.argmax(axis=1) == truth
    order = np.argsort(-score)
    good = np.flatnonzero(np.cumsum(right[order]) >= accuracy * np.arange(1, len(order) + 1))
    reject_below = float(score[order][good[-1]]) if len(good) else 1.0
    return LanguageModel(languages, weights, bias.astype(np.float64), float(temperature), reject_below)


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, lang_pred, score, rejected)``, one row per input row.

    Null texts and texts without a letter get ``und`` and the score 0, and are
    rejected. Other texts always get the likeliest language; ``rejected`` says
    that its score is below what the wanted accuracy needs.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            found = [model.predict(t.as_py()) for t in batch.column(1)]
            languages, scores = [f[0] for f in found], [f[1] for f in found]
            rejected = [lang == UNKNOWN or score < model.reject_below for lang, score in found]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(languages, pa.string()), pa.array(scores, pa.float64()), pa.array(rejected, pa.bool_())], ["id", "lang_pred", "score", "rejected"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, f"id {kind}, lang_pred string, score double, rejected boolean").withColumnRenamed("id", id_col)
