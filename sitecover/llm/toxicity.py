"""Score toxicity with a weighted lexicon of word beginnings.

Texts are folded first: case, letters that only look Latin, and digits or signs that
stand for letters.  One Aho-Corasick automaton finds all lexicon entries and all
exception phrases in a single pass; an entry inside an exception phrase doesn't count.
The weights found are set against the length of the text.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitecover.llm.labelled import fold_of, training_texts

# Letters of other scripts that look like Latin ones, and what they look like.
HOMOGLYPHS = dict(zip("авекмнорстухіјѕԁɡοαερτυικν", "abekmhopctyxijsdgoaeptuikv"))
# Digits and signs written for letters; only inside words.
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i"}
# Phrases in which a listed word means no harm.
EXCEPTIONS = ("class clown", "clown fish", "trash can", "trash bag", "trash bin", "sore loser")

TRAINING_ROWS = 12_000  # bound of the labelled sample the lexicon is learned from
SHORTEST, LONGEST = 4, 10  # letters of an entry
LEAST_TEXTS = 4  # labelled texts an entry must explain
LEAST_WEIGHT = 1.5  # log odds of an entry
WORD = re.compile(r"[^\W_]+")
DISGUISED = re.compile(r"(?<=[^\W\d_])[013457@$!]+(?=[^\W\d_])|(?<![^\W_])[013457@$]+(?=[^\W\d_])")
HOMOGLYPH_TABLE = str.maketrans(HOMOGLYPHS)


def fold(text: str) -> str:
    """Lower case, with look-alike letters and letter substitutes undone."""
    text = text.lower()
    if not text.isascii():
        text = text.translate(HOMOGLYPH_TABLE)
    return DISGUISED.sub(lambda m: "".join(SUBSTITUTES[c] for c in m[0]), text)


def beginnings(text: str) -> set[str]:
    """Distinct words of a folded text and their beginnings, as far as an entry can be."""
    return {word[:n] for word in set(WORD.findall(text)) for n in range(SHORTEST, min(len(word), LONGEST) + 1)}


@dataclass
class Lexicon:
    """Entries with weights, and how what is found in a text becomes a probability."""

    weights: dict[str, float]
    curve: np.ndarray
    exceptions: Sequence[str] = EXCEPTIONS

    def automaton(self):
        import ahocorasick

        found = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            found.add_word(entry, (len(entry), weight))
        for phrase in self.exceptions:
            found.add_word(phrase, (len(phrase), 0.0))
        if len(found):
            found.make_automaton()
        return found


def search(automaton, text: str) -> tuple[float, float]:
    """Sum and maximum of the weights of all words that begin with an entry, outside exceptions."""
    best: dict[int, tuple[int, float]] = {}
    excused = []
    for end, (length, weight) in automaton.iter(text) if len(automaton) else ():
        start = end - length + 1
        if start and text[start - 1].isalnum():
            continue
        if weight == 0:
            excused.append((start, end))
        elif length > best.get(start, (0, 0))[0]:
            best[start] = (length, weight)
    found = [w for at, (_, w) in best.items() if not any(a <= at <= b for a, b in excused)]
    return sum(found), max(found, default=0.0)


def search_all(automaton, texts: list[str | None]) -> np.ndarray:
    """Weight found, strongest entry and words of each text."""
    found = np.zeros((len(texts), 3))
    for i, text in enumerate(texts):
        if text:
            found[i] = (*search(automaton, fold(text)), len(text.split()))
    return found


def evidence(found: np.ndarray) -> np.ndarray:
    """Terms of the score: a constant, all weight found, the strongest entry, and the length."""
    weight, strongest, words = found.T
    return np.stack([np.ones(len(found)), np.log1p(weight), strongest, np.log(np.maximum(words, 1))], axis=1)


def fit_curve(found: np.ndarray, label: np.ndarray) -> np.ndarray:
    """Logistic regression on :func:`evidence`, by Newton steps with a small penalty."""
    x, curve = evidence(found), np.zeros(4)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ curve, -30, 30)))
        pull = np.diag([1e-3, 0.1, 0.1, 0.1])
        curve -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + pull, x.T @ (p - label) + pull @ curve)
    return curve


def probability(curve: np.ndarray, found: np.ndarray) -> np.ndarray:
    """0 to 1; texts in which nothing was found score 0."""
    z = evidence(found) @ curve
    return np.where(found[:, 0] > 0, 1 / (1 + np.exp(-np.clip(z, -30, 30))), 0.0)


def learn_lexicon(toxic: list[set[str]], clean: dict[str, int], n_clean: int) -> dict[str, float]:
    """Entries that explain the toxic texts, by greedy cover.

    Each step takes the entry that gives most evidence on toxic texts which no entry
    explains yet: their number times the log odds of the entry.  So one entry stands for
    all words of a stem, and chance words of a few texts stay out.
    """
    places = defaultdict(set)
    for i, own in enumerate(toxic):
        for entry in own:
            places[entry].add(i)
    weight = {e: float(np.log((len(at) + 0.5) / (len(toxic) + 1) * (n_clean + 1) / (clean.get(e, 0) + 0.5)))
              for e, at in places.items() if len(at) >= LEAST_TEXTS}
    places = {e: places[e] for e, w in weight.items() if w >= LEAST_WEIGHT}
    left, chosen = set(range(len(toxic))), {}
    while left and places:
        gain = {e: len(at & left) for e, at in places.items()}
        places = {e: at for e, at in places.items() if gain[e] >= LEAST_TEXTS}
        if places:
            # the shortest of equally good beginnings covers most forms
            entry = min(places, key=lambda e: (-gain[e] * weight[e], len(e), e))
            chosen[entry] = weight[entry]
            left -= places.pop(entry)
    return chosen


def _texts_by_label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Entries of each toxic text; for clean texts, counts summed over the task."""
    counts, n = Counter(), 0
    for batch in batches:
        for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
            own = beginnings(fold(text))
            if label:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([" ".join(sorted(own))]), pa.array([-1], pa.int64())], names=["entries", "n"])
            else:
                counts.update(own)
                n += 1
    counts[""] = n
    yield pa.RecordBatch.from_arrays(
        [pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], names=["entries", "n"])


def train(examples: DataFrame, exceptions: Sequence[str] = EXCEPTIONS) -> Lexicon:
    """A lexicon from ``(text, label)`` examples; empty if none of them is toxic."""
    found = examples.mapInArrow(_texts_by_label, "entries string, n long")
    found = found.persist()
    toxic = sorted({r[0] for r in found.where("n < 0").select("entries").toLocalIterator()})
    toxic = [set(own.split()) for own in toxic]
    seen = Counter(entry for own in toxic for entry in own)
    wanted = [e for e, n in seen.items() if n >= LEAST_TEXTS]
    spark = examples.sparkSession
    clean = {r[0]: r[1] for r in found.where("n >= 0").groupBy("entries").agg(F.sum("n")).join(
        F.broadcast(spark.createDataFrame([(e,) for e in [*wanted, ""]], "entries string")), "entries").collect()}
    found.unpersist()
    lexicon = Lexicon(learn_lexicon(toxic, clean, clean.get("", 0)), np.zeros(4), exceptions)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        for batch in batches:
            found = search_all(automaton, batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([*map(pa.array, found.T), batch.column("label")],
                                             names=["weight", "strongest", "words", "label"])

    rows = examples.mapInArrow(measure, "weight double, strongest double, words double, label int").collect()
    rows = np.array(sorted(map(tuple, rows)), np.float64).reshape(-1, 4)
    lexicon.curve = fit_curve(rows[:, :3], rows[:, 3])
    return lexicon


def score_texts(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher is more toxic) and ``found_weight`` of every whole text.

    Null reads as empty; an empty text has the lowest score.
    """
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = shared.value
        automaton = lexicon.automaton()
        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                part = batch.slice(low, 500)
                found = search_all(automaton, part.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(probability(lexicon.curve, found)), pa.array(found[:, 0])],
                    names=["doc_id", "score", "found_weight"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(score, "doc_id long, score double, found_weight double"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two of three folds of the labels."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    lexicon = train(training_texts(docs, labels, "toxic", fold_of("doc_id", 3) != 1, TRAINING_ROWS))
    return score_texts(docs, lexicon).select(
        "doc_id", (fold_of("doc_id", 3) == 1).alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"))
