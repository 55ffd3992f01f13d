"""Toxicity scores from a subsequence string kernel, a Nyström approximation and a linear SVM.

Words are compared by the character subsequences of length three that they share, each
weighted down by the stretch it spans. An insult keeps most of its subsequences when letters
are inserted, dropped or parted by symbols, so variants stay close to it.

The support vector machine works on a word's kernel values with a set of landmark words. As
the kernel is an inner product, the trained machine folds into one weight per subsequence:
scoring a word adds up the weights of its own subsequences, and a document is as toxic as its
worst word. Labels are known for whole documents only, so training first finds the words that
set toxic texts apart, then separates those from ordinary words.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.llm.common import read, steps, with_fields

#: Widest stretch of a subsequence, and the weight that each further character costs.
SPAN, DECAY = 6, 0.7
#: Letter classes: 0 is a word's edge, 1-26 a-z, then 16 for all other letters together.
CLASSES = 43
#: Digits commonly written for letters.
LOOKALIKES = dict(zip("013457", "oieast"))
#: Single characters parted by spaces, as in a spelt-out word.
SPELT = re.compile(r"(?<!\S)(?:\S ){3,}\S(?!\S)")
#: Symbols that do not make a word another one.
MARKS = "!\"#$%&'()*+,-./:;<=>?@[]^_`{|}~"
#: Word scores a task remembers before it starts anew.
REMEMBERED = 400_000


def letter_classes() -> np.ndarray:
    """The class of each character below U+0250; -1 for those that are no letters."""
    table = np.full(0x250, -1)
    for code in range(0x250):
        letter = LOOKALIKES.get(chr(code), chr(code).lower()[0])
        if letter.isalpha():
            table[code] = ord(letter) - 96 if "a" <= letter <= "z" else 27 + ord(letter) % 16
    table[10] = 0
    return table


LETTERS = letter_classes()


def words_of(text: str) -> list[str]:
    """Lower-cased stretches between white space; spelt-out words are put together."""
    text = text.lower()
    return SPELT.sub(lambda m: m[0].replace(" ", ""), text).split()


def subsequences(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For each pattern of gaps: the words it occurs in, the subsequences' codes, their weight."""
    codes = np.frombuffer(("\n" + "\n".join(words) + "\n").encode("utf-32-le"), np.uint32)
    classes = np.where(codes < len(LETTERS), LETTERS[np.minimum(codes, len(LETTERS) - 1)], 27 + codes % 16).astype(np.int64)
    classes = classes[classes >= 0]
    edges = np.flatnonzero(classes == 0)
    word = np.cumsum(classes == 0) - 1
    room = np.append(edges, edges[-1])[word + 1] - np.arange(len(classes))
    for stretch in range(2, SPAN + 1):
        first = np.flatnonzero(room >= stretch)
        for middle in range(1, stretch):
            code = (classes[first] * CLASSES + classes[first + middle]) * CLASSES + classes[first + stretch]
            yield word[first], code, DECAY**stretch


def kernel_sums(words: list[str], weights: np.ndarray, step: int = 20_000) -> np.ndarray:
    """Sum of ``weights`` (one or more columns per subsequence) over each word, the word's own
    vector scaled to unit length. Works on ``step`` words at a time."""
    if len(words) > step:
        return np.vstack([kernel_sums(words[i : i + step], weights) for i in range(0, len(words), step)])
    total, size = np.zeros((len(words), weights.shape[1])), np.zeros(len(words))
    for word, code, weight in subsequences(words):
        for column in range(weights.shape[1]):
            total[:, column] += np.bincount(word, weights[code, column] * weight, len(words))
        size += np.bincount(word, minlength=len(words)) * weight**2
    return total / np.sqrt(np.maximum(size, 1e-9))[:, None]


def subsequence_vectors(words: list[str]) -> np.ndarray:
    """The kernel's feature vectors of a few words, one column each, of about unit length."""
    table, size = np.zeros((CLASSES**3, len(words)), np.float32), np.zeros(len(words))
    for word, code, weight in subsequences(words):
        np.add.at(table, (code, word), weight)
        size += np.bincount(word, minlength=len(words)) * weight**2
    table /= np.sqrt(np.maximum(size, 1e-9)).astype(np.float32)
    return table


@dataclass
class Model:
    """Weights of subsequences, and the logistic curve from worst word to probability."""

    weights: np.ndarray
    slope: float
    offset: float

    def probability(self, worst: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * worst + self.offset, -30, 30)))


def distinct_texts(texts: list[set[str]]) -> list[int]:
    """Positions of texts that are no near copies of an earlier one (by the min-hashes of their long words,
    which unrelated texts rarely share)."""
    seen: set[tuple[int, int]] = set()
    found = []
    for number, words in enumerate(texts):
        long = [w.encode() for w in words if len(w) >= 12]
        keys = {(i, min(zlib.crc32(w, i + 1) for w in long)) for i in range(4)} if long else set()
        if len(keys & seen) < 2:
            found.append(number)
        seen |= keys
    return found


def telling_words(texts: list[set[str]], toxic: np.ndarray) -> list[str]:
    """Words in so many toxic and so few clean texts that chance does not explain it.

    The evidence of a word is the log-likelihood gained by giving it a toxic share of its own;
    it has to exceed the logarithm of the number of words tried.
    """
    bad = Counter(w for words, is_toxic in zip(texts, toxic) if is_toxic for w in words)
    good = Counter(w for words, is_toxic in zip(texts, toxic) if not is_toxic for w in words)
    base = toxic.mean() if len(toxic) else 0.0
    if not 0 < base < 1:
        return []
    names = sorted(bad)
    b = np.array([bad[w] for w in names], float)
    n = b + np.array([good[w] for w in names])
    share = b / n
    gain = b * np.log(share / base) + (n - b) * np.log(np.maximum(1 - share, 1e-12) / (1 - base))
    telling = (b >= 3) & (share > max(0.5, (1 + base) / 2)) & (gain > np.log(len(names)))
    return [w for w, t in zip(names, telling) if t]


def separate(x: np.ndarray, y: np.ndarray, cost: np.ndarray, ridge: float = 1e-2) -> np.ndarray:
    """A linear SVM with squared hinge loss, solved by Newton steps; the last weight is the bias."""
    x = np.hstack([x, np.ones((len(x), 1))])
    w = np.zeros(x.shape[1])
    for _ in range(30):
        near = y * (x @ w) < 1
        scaled = x[near] * cost[near, None]
        new = np.linalg.solve(scaled.T @ x[near] + ridge * np.eye(len(w)), scaled.T @ y[near])
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


def logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a lightly regularised logistic curve."""
    x, w = np.stack([x, np.ones(len(x))], 1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        pull = x.T @ (p - y) + 1e-2 * w
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2), pull)
    return float(w[0]), float(w[1])


def fit(texts: list[str], labels: list[int], landmarks: int = 200, ordinary: int = 4000) -> Model:
    """Trains on labelled texts (1 toxic, 0 clean); copies of a text count once."""
    known = dict(zip(texts, labels))
    toxic = np.array([bool(v) for v in known.values()], bool)
    words = [{w.strip(MARKS) for w in words_of(t)} - {""} for t in known]
    own = distinct_texts(words)
    insults = telling_words([words[i] for i in own], toxic[own])
    if not insults:
        rate = float(toxic.mean()) if len(toxic) else 0.0
        return Model(np.zeros((CLASSES**3, 1)), 0.0, float(np.log(max(rate, 1e-3) / max(1 - rate, 1e-3))))
    counts = Counter(w for ws, bad in zip(words, toxic) if not bad for w in ws if w not in set(insults))
    others = [w for w, _ in sorted(counts.items(), key=lambda c: (-c[1], c[0]))[:ordinary]]
    for _ in range(3):
        chosen = insults[: landmarks // 2]
        chosen += others[:: max(1, len(others) // (landmarks - len(chosen)))][: landmarks - len(chosen)]
        vectors = subsequence_vectors(chosen)
        values, axes = np.linalg.eigh((vectors.T @ vectors).astype(np.float64))
        whitening = axes / np.sqrt(np.maximum(values, 1e-6))
        sample = [*insults, *others]
        x = kernel_sums(sample, vectors) @ whitening
        y = np.where(np.arange(len(sample)) < len(insults), 1.0, -1.0)
        cost = np.where(y > 0, len(others) / len(insults), 1.0)
        w = separate(x, y, cost)
        model = Model((vectors @ (whitening @ w[:-1]).astype(np.float32))[:, None], 1.0, 0.0)
        # Ordinary words that the machine still takes for insults join the next sample.
        pool = sorted(counts)
        scores = kernel_sums(pool, model.weights)[:, 0]
        hard = {pool[i] for i in np.argsort(-scores)[: ordinary // 4]}
        others = [*others, *sorted(hard - set(others))]
    scorer = Scorer(model)
    worst = scorer.worst(list(known))
    model.slope, model.offset = logistic(worst, toxic.astype(float))
    return model


class Scorer:
    """Scores texts with a model, remembering the scores of words."""

    def __init__(self, model: Model):
        self.model = model
        self.known: dict[str, float] = {}

    def worst(self, texts: list[str]) -> np.ndarray:
        """The highest word score of each text; 0 for texts without words."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        known, split = self.known, [set(words_of(t)) for t in texts]
        new = [w for w in set().union(*split) if w not in known]
        if new:
            known.update(zip(new, kernel_sums(new, self.model.weights)[:, 0].tolist()))
        return np.array([max(map(known.__getitem__, words), default=0.0) for words in split])


def fit_on_tables(docs: DataFrame, labels: DataFrame, most_rows: int = 4000, most_chars: int = 8000) -> Model:
    """Fits on at most ``most_rows`` labelled documents of up to ``most_chars`` characters,
    at most a quarter of them toxic, chosen by a hash of their id."""
    labels = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    order = F.xxhash64("doc_id")
    clean = labels.where("toxic = 0").orderBy(order).limit(most_rows * 3 // 4)
    sample = F.broadcast(labels.where("toxic = 1").orderBy(order).limit(most_rows // 4).unionByName(clean))
    rows = (
        docs.where((F.char_length("text") <= most_chars) & F.col("text").isNotNull())
        .select("doc_id", "text")
        .join(sample, "doc_id")
        .orderBy(order, "text")
        .limit(most_rows)
        .select("text", "toxic")
        .toArrow()
    )
    return fit(rows.column("text").to_pylist(), rows.column("toxic").to_pylist())


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """Adds ``score``, the probability from 0 to 1 that the column ``text`` is toxic.

    Null and empty texts get the score of a text without any words. An existing column
    ``score`` is replaced; all other columns pass through.
    """
    docs = docs.drop("score")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(shared.value)
        for batch in batches:
            for part in steps(batch):
                scores = shared.value.probability(scorer.worst([t or "" for t in part.column("text").to_pylist()]))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(scores)], names=[*part.schema.names, "score"])

    return docs.mapInArrow(run, with_fields(docs, score="double"))


def held_out() -> Column:
    """The fifth of all documents whose labels are kept for testing."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that has seen no label of the held-out fifth."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    model = fit_on_tables(docs, read(spark, tables_dir, "labels").where(~held_out()))
    return score_toxicity(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
