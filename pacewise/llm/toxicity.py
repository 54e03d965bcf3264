"""Toxic spans and document scores from a linear-chain conditional random field.

The chain tags each word as toxic or clean. A word is seen through hashed
features (itself and its beginnings, so unseen endings of a known stem count
too), and neighbouring tags depend on each other. Forward-backward gives the
probability that each word is toxic; a document's score rests on the sum of
these over its suspicious words, so that very long clean texts don't add up.

Only whole documents carry labels, so words are labelled first: the few
features that together occur in the toxic documents, and hardly in clean ones,
mark the toxic words of the toxic documents. The field is then trained on these
labelled words.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacewise.llm.batches import remembered, small_batches

_PREFIXES = range(3, 9)
# A-Z become a-z; ASCII other than letters parts words.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalpha() else 32 for b in range(256))
_WORD = re.compile(rb"[^ ]+")
SURE_RATIO = 4.0


def features(word: bytes) -> list[int]:
    """Hashed features: the word, and its first 3 to 8 characters where it is longer."""
    letters = word.decode()
    return [zlib.crc32(word), *(zlib.crc32(letters[:n].encode(), n) for n in _PREFIXES if len(letters) > n)]


def _lanes(lengths: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Documents from longest to shortest, and how many have a word at each position."""
    order = np.argsort(-lengths, kind="stable")
    longest = int(lengths.max(initial=0))
    return order, (len(lengths) - np.searchsorted(np.sort(lengths), np.arange(longest), side="right")).tolist()


def forward_backward(scores: np.ndarray, lengths: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log-odds of toxic against clean from the left and from the right of each word.

    ``scores`` are the words' own log-odds, one document after another;
    ``moves[i, j]`` is the weight of tag ``j`` after tag ``i``. All documents
    advance together, one word at a time.
    """
    order, active = _lanes(lengths)
    starts = (np.cumsum(lengths) - lengths)[order]
    stops = starts + lengths[order] - 1
    (m00, m01), (m10, m11) = np.exp(moves)
    odds = np.exp(np.clip(scores, -30, 30))
    left, right = np.empty_like(odds), np.ones_like(odds)
    before = None
    for t, n in enumerate(active):
        at = starts[:n] + t
        before = odds[at] if before is None else odds[at] * (m01 + before[:n] * m11) / (m00 + before[:n] * m10)
        np.minimum(before, 1e12, out=before)
        left[at] = before
    after = None
    for t, n in enumerate(active):
        at = stops[:n] - t
        if after is not None:
            seen = after[:n] * odds[at + 1]
            after = (m10 + seen * m11) / (m00 + seen * m01)
            right[at] = after
        else:
            after = np.ones(n)
    return left, right


@dataclass
class ToxicityModel:
    """Weights of the field, and the line that turns a document's evidence into a probability."""

    weights: dict[int, float] = field(default_factory=dict)
    bias: float = -5.0
    moves: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))
    slope: float = 1.0
    offset: float = 0.0

    def probabilities(self, scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        left, right = forward_backward(scores, lengths, self.moves)
        return 1 - 1 / (1 + left * right)

    def score(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * np.log(evidence + 1e-3) + self.offset, -30, 30)))


def evidence(p: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Per document: the expected number of toxic words among those with a chance of a quarter or more, plus the highest chance."""
    ends = np.cumsum(lengths)
    sums = np.concatenate([[0.0], np.cumsum(np.where(p >= 0.25, p, 0))])
    highest, full = np.zeros(len(lengths)), lengths > 0
    if full.any():
        highest[full] = np.maximum.reduceat(p, (ends - lengths)[full])
    return highest + np.maximum(sums[ends] - sums[ends - lengths], 0)


def _label_words(docs: list[np.ndarray], rows: np.ndarray, size: int, toxic: np.ndarray) -> np.ndarray:
    """Which distinct words mark toxic documents, as a mask over ``rows`` (features by word, padded with ``size``).

    A feature marks them if it is surely more frequent in toxic than in clean
    documents: the ratio of the two rates, less two standard errors of its
    logarithm, must exceed ``SURE_RATIO``. Few clean documents with a word by
    chance don't rule it out, and few toxic ones don't make it telling.
    """
    seen = [np.setdiff1d(rows[d], [size]) for d in docs]
    count = lambda keep: np.bincount(np.concatenate([s for s, k in zip(seen, keep) if k] or [np.zeros(0, int)]).astype(int), minlength=size) + 0.5
    bad, good = count(toxic), count(~toxic)
    ratio = np.log(bad / (toxic.sum() + 1)) - np.log(good / ((~toxic).sum() + 1))
    telling = np.flatnonzero(ratio - 2 * np.sqrt(1 / bad + 1 / good) > np.log(SURE_RATIO))
    return np.isin(rows, telling).any(axis=1)


def _signature(text: str) -> int:
    """The smallest hash of three neighbouring words: near copies of a text mostly share it."""
    words = words_of(text)
    return min((zlib.crc32(b" ".join(words[i : i + 3])) for i in range(max(1, len(words) - 2))), default=0)


def fit(sample: list[tuple[int, str]], rounds: int = 80, prior: float = 0.1) -> ToxicityModel:
    """Train on ``(label, text)`` rows, label 1 for toxic. Without both labels every score is low.

    A sample often has more toxic documents than the corpus; scores are probabilities where their share is ``prior``.

    Of near copies one is used, as what they share would look telling.
    """
    model = ToxicityModel()
    sample = list({_signature(text): (label, text) for label, text in sample}.values())
    toxic = np.array([label == 1 for label, _ in sample], bool)
    if not toxic.any() or toxic.all():
        model.offset = -5.0
        return model
    number: dict[bytes, int] = {}
    docs = [np.array([number.setdefault(w, len(number)) for w in words_of(text)], int) for _, text in sample]
    width = 1 + len(_PREFIXES)
    place: dict[int, int] = {}
    own = [[place.setdefault(f, len(place)) for f in features(w)] for w in number]
    size = len(place)
    rows = np.array([r + [size] * (width - len(r)) for r in own], np.int32).reshape(-1, width)
    # Features of one or two documents say nothing about others; without them the model stays small.
    used = np.bincount(np.concatenate([np.unique(rows[np.unique(d)]) for d in docs]), minlength=size + 1)
    rows[used[rows] < 3] = size
    lengths = np.array([len(d) for d in docs])
    words = np.concatenate(docs)
    tags = (_label_words([np.unique(d) for d in docs], rows, size, toxic)[words] & np.repeat(toxic, lengths)).astype(float)
    ends = np.cumsum(lengths)
    inner = np.ones(len(words), bool)
    inner[(ends - lengths)[lengths > 0]] = False
    now = np.flatnonzero(inner)
    weights, pace = np.zeros(size + 1), np.full(size + 1, 1e-3)
    extra, extra_pace = np.array([model.bias, 0.0, 0.0, 0.0]), np.full(4, 1e-3)
    for _ in range(rounds):
        model.moves = np.array([[0.0, extra[1]], [extra[2], extra[3]]])
        scores = (weights[rows].sum(axis=1) + extra[0])[words]
        left, right = forward_backward(scores, lengths, model.moves)
        p = 1 - 1 / (1 + left * right)
        # Probabilities of the tag pairs at neighbouring words.
        a, seen = left[now - 1], np.exp(np.clip(scores[now], -30, 30)) * right[now]
        pairs = np.stack([np.ones_like(a), seen * np.exp(extra[1]), a * np.exp(extra[2]), a * seen * np.exp(extra[3])])
        pairs /= pairs.sum(axis=0)
        x, y = tags[now - 1], tags[now]
        pull = np.array([(tags - p).sum(), ((1 - x) * y - pairs[1]).sum(), (x * (1 - y) - pairs[2]).sum(), (x * y - pairs[3]).sum()])
        by_word = np.bincount(words, tags - p, len(rows))
        slope = np.bincount(rows.ravel(), np.repeat(by_word, width), size + 1) - 1e-3 * weights
        slope[size] = 0
        pace += slope**2
        weights += 0.5 * slope / np.sqrt(pace)
        extra_pace += pull**2
        extra += 0.2 * pull / np.sqrt(extra_pace)
    model.weights = {f: float(weights[i]) for f, i in place.items() if abs(weights[i]) > 1e-2}
    model.bias = float(extra[0])
    model.moves = np.array([[0.0, extra[1]], [extra[2], extra[3]]])
    p = model.probabilities((weights[rows].sum(axis=1) + extra[0])[words], lengths)
    x = np.log(evidence(p, lengths) + 1e-3)
    line, share = np.zeros(2), np.where(toxic, prior / toxic.mean(), (1 - prior) / (1 - toxic.mean()))
    for _ in range(500):
        q = 1 / (1 + np.exp(-np.clip(line[0] * x + line[1], -30, 30)))
        line += 0.1 * (np.array([(share * (toxic - q) * x).mean(), (share * (toxic - q)).mean()]) - 1e-3 * line)
    model.slope, model.offset = float(max(line[0], 1e-3)), float(line[1])
    return model


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased runs of letters and non-ASCII characters."""
    return (text or "").encode().translate(_FOLD).split()


class _Scores(dict):
    """The log-odds of words met so far."""

    def __init__(self, model: ToxicityModel):
        super().__init__()
        self.model = model

    def __missing__(self, word: bytes) -> float:
        score = self.model.bias + sum(self.model.weights.get(f, 0.0) for f in features(word))
        if len(self) >= 100_000:
            self.clear()
        self[word] = score
        return score


def _scores(shared: Broadcast) -> _Scores:
    return _Scores(shared.value)


def _spans(text: str, flagged: np.ndarray) -> list[dict[str, int]]:
    """Character ranges of the flagged words; neighbours are joined."""
    data = text.encode()
    folded, out = data.translate(_FOLD), []
    flags = set(np.flatnonzero(flagged).tolist())
    for i, word in enumerate(_WORD.finditer(folded)):
        if i in flags:
            start = len(data[: word.start()].decode())
            stop = start + len(data[word.start() : word.end()].decode())
            if i - 1 in flags:
                out[-1]["stop"] = stop
            else:
                out.append({"start": start, "stop": stop})
    return out


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, score double, spans array<struct<start,stop>>)``, one row per input row.

    ``spans`` are the character ranges of words more likely toxic than not.
    Null texts and texts without words get the score of no toxic word.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    span_type = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, scores = shared.value, remembered(_scores, shared)
        for batch in small_batches(batches, size=8 << 20):
            texts = batch.column(1).to_pylist()
            own = [np.array([scores[w] for w in words_of(t)], np.float64) for t in texts]
            lengths = np.array([len(s) for s in own], int)
            p = model.probabilities(np.concatenate([*own, np.zeros(0)]), lengths)
            ends = np.cumsum(lengths)
            flagged = [p[e - n : e] > 0.5 for e, n in zip(ends, lengths)]
            spans = [_spans(t, f) if f.any() else [] for t, f in zip(texts, flagged)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(evidence(p, lengths))), pa.array(spans, span_type)], ["id", "score", "spans"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, f"id {kind}, score double, spans array<struct<start:int,stop:int>>").withColumnRenamed("id", id_col)
