"""Toxicity scores from gradient-boosted trees over a few dense features, calibrated by isotonic regression.

Insults are learned from labelled documents as words and word beginnings that
occur almost only in toxic ones, whatever the language. The features say how
dense they are, how near they stand to a second person, and how much of the
text is capitals, exclamations and disguised words. Lexicon, trees and
calibration are each fitted on their own part of the training rows.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.frames import append_columns

# Labelled documents used for training, and entries of the learned lexicon.
MAX_ROWS = 30_000
MAX_ENTRIES = 20_000
# Words a Python worker remembers.
CACHE_SIZE = 400_000
# Words between an insult and a second person that still belong together.
NEAR = 3

SECOND_PERSON = set("you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta vous votre tú ti usted ustedes vosotros".split())
# Digits and signs that stand for letters in disguised words.
DISGUISE = str.maketrans("013457@$!", "oieastasi")
HIT, PERSON, CAPITALS, DISGUISED = 1, 2, 4, 8
FEATURES = ["hits", "hit_rate", "near_person", "capitals", "exclamations", "questions", "disguised", "length"]


def _stems(word: str) -> list[str]:
    """The bare word, closed by a full stop, and its beginnings of 4 to 8 letters."""
    return [word + ".", *(word[:n] for n in range(4, min(len(word), 8) + 1))]


def _bare(word: str) -> str:
    return word.lower().strip(".,;:!?\"'()[]*#$%&|<>-_")


def learn_lexicon(rows: DataFrame) -> list[str]:
    """Stems found in several toxic documents of ``rows`` (text, label) and hardly in others."""

    def counts(wanted):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            seen: Counter[str] = Counter()
            for batch in batches:
                for t in batch.column(0):
                    stems = {s for w in set(t.as_py().split()) for s in _stems(_bare(w))}
                    seen.update(stems if wanted is None else stems & wanted.value)
            yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())], names=["stem", "n"])

        return run

    def totals(part: DataFrame, wanted=None) -> DataFrame:
        return part.select("text").mapInArrow(counts(wanted), "stem string, n bigint").groupBy("stem").agg(F.sum("n").alias("n"))

    toxic, other = rows.where("label = 1"), rows.where("label = 0")
    sizes = {r["label"]: r["n"] for r in rows.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    n_toxic, n_other = sizes.get(1.0, 0), sizes.get(0.0, 0)
    often = totals(toxic).where(F.col("n") >= max(2, n_toxic // 200)).orderBy(F.desc("n"), "stem").limit(20 * MAX_ENTRIES)
    found = {r["stem"]: r["n"] for r in often.collect()}
    elsewhere = {r["stem"]: r["n"] for r in totals(other, rows.sparkSession.sparkContext.broadcast(set(found))).collect()}
    lift = {s: (n / max(n_toxic, 1)) / ((elsewhere.get(s, 0) + 0.5) / max(n_other, 1)) for s, n in found.items()}
    return sorted((s for s in found if lift[s] >= 15), key=lambda s: (-found[s] * lift[s], s))[:MAX_ENTRIES]


class _Words:
    """What each word says by itself, as bit flags, remembered per worker."""

    def __init__(self, lexicon: list[str]):
        self.lexicon = set(lexicon)
        self.flags: dict[str, int] = {}

    def look_up(self, word: str) -> int:
        bare = _bare(word)
        plain = re.sub(r"[^\w]|_", "", word.lower().translate(DISGUISE))
        disguised = plain != bare and any(c.isalpha() for c in bare) and bool(re.search(r"\w[\d@$!*]+\w", word))
        hit = any(s in self.lexicon for s in _stems(bare)) or disguised and plain + "." in self.lexicon
        out = HIT * hit | PERSON * (bare in SECOND_PERSON) | CAPITALS * (len(bare) > 1 and word.isupper()) | DISGUISED * disguised
        if len(self.flags) >= CACHE_SIZE:
            self.flags.clear()
        self.flags[word] = out
        return out

    def features(self, text: str | None) -> list[float]:
        words = (text or "").split()
        n = len(words)
        try:
            flags = np.frombuffer(bytes(map(self.flags.__getitem__, words)), np.uint8)
        except KeyError:
            known = self.flags
            flags = np.array([known[w] if w in known else self.look_up(w) for w in words], np.uint8)
        hits = np.flatnonzero(flags & HIT)
        near = 0
        if len(hits):
            people = np.flatnonzero(flags & PERSON)
            if len(people):
                at = np.searchsorted(people, hits)
                before, after = people[np.maximum(at - 1, 0)], people[np.minimum(at, len(people) - 1)]
                near = int((np.minimum(abs(hits - before), abs(after - hits)) <= NEAR).sum())
        share = lambda k: k / max(n, 1)
        caps, disguised = np.count_nonzero(flags & CAPITALS), np.count_nonzero(flags & DISGUISED)
        marks = [(text or "").count(c) for c in "!?"]
        return [float(len(hits)), share(len(hits)), share(near), share(caps), *map(share, marks), share(disguised), float(np.log1p(n))]


_LOADED: dict[int, _Words] = {}


def with_features(docs: DataFrame, lexicon: list[str], text: str = "text") -> DataFrame:
    """``docs`` with the columns in ``FEATURES``; an empty or null text has zeros."""
    shared, key = docs.sparkSession.sparkContext.broadcast(lexicon), hash(tuple(lexicon))

    def compute(texts: pa.Array) -> list:
        if key not in _LOADED:
            _LOADED.clear()
            _LOADED[key] = _Words(shared.value)
        return list(zip(*[_LOADED[key].features(t.as_py()) for t in texts])) or [[] for _ in FEATURES]

    return append_columns(docs, text, ", ".join(f"{f} double" for f in FEATURES), compute)


class ToxicityModel:
    def __init__(self, lexicon: list[str], trees, calibration, base: float):
        self.lexicon, self.trees, self.calibration, self.base = lexicon, trees, calibration, base

    @classmethod
    def fit(cls, rows: DataFrame) -> ToxicityModel:
        """Train on ``rows`` (doc_id, text, label 0 or 1). Without both labels the score is their mean."""
        rows = rows.withColumn("fold", F.pmod(F.xxhash64(F.lit("fold"), "doc_id"), F.lit(10))).persist()
        try:
            per_fold = {(r["fold"], r["label"]) for r in rows.select("fold", "label").distinct().collect()}
            base = rows.agg(F.avg("label")).first()[0]
            if {y for _, y in per_fold} != {0.0, 1.0}:
                return cls([], None, None, base or 0.0)
            parts = []
            for low, high in ((0, 4), (5, 7), (8, 9)):
                both = {y for f, y in per_fold if low <= f <= high} == {0.0, 1.0}
                parts.append(rows.where(F.col("fold").between(low, high)) if both else rows)
            lexicon = learn_lexicon(parts[0])
            vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
            table = lambda part: vectors.transform(with_features(part, lexicon)).select("label", "features")
            training = table(parts[1]).persist()
            trees = GBTClassifier(maxDepth=3, maxIter=12, stepSize=0.3, seed=7, cacheNodeIds=False).fit(training)
            training.unpersist()
            held = cls._raw(trees.transform(table(parts[2]))).select("label", "raw")
            return cls(lexicon, trees, IsotonicRegression(featuresCol="raw").fit(held), base)
        finally:
            rows.unpersist()

    @staticmethod
    def _raw(scored: DataFrame) -> DataFrame:
        return scored.withColumn("raw", vector_to_array("probability")[1])

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """``docs`` with ``score``, the calibrated chance that a text is toxic."""
        names = [c for c in docs.columns if c.lower() != "score"]
        if self.trees is None:
            return docs.select(*names, F.lit(self.base).alias("score"))
        packed = docs.select(F.struct(*names).alias("row"), F.col(text).alias("text"))
        vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(with_features(packed, self.lexicon).drop("text"))
        scored = self._raw(self.trees.transform(vectors)).select("row", "raw")
        calibrated = self.calibration.setPredictionCol("calibrated").transform(scored)
        # Texts on one step of the calibration keep the order of the trees.
        blended = 0.98 * F.col("calibrated") + 0.02 * F.col("raw")
        return calibrated.select("row.*", F.least(F.greatest(blended, F.lit(0.0)), F.lit(1.0)).alias("score"))
