"""Quality and toxicity of documents by co-training on two views.

One model sees only the words of a text, the other only what is known of the page: its
source, language, size and layout.  In each round either model labels documents out of the
whole table that it is sure of, and the other learns from them.  Held-out labels then tell how
far to trust each view, and the calibrated sum scores every document.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.linear_model import DIMENSIONS, Rows, fit, fuse, sigmoid
from orderlens.llm.sketches import word_hashes
from orderlens.session import scratch_path, stage

TARGETS = ("quality", "toxic")
VIEWS = ("words", "page")
# Punctuation parts words; letters beyond ASCII stay.
APART = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
MARKS = bytes(b for b in range(33, 127) if not chr(b).isalnum())


@dataclass(frozen=True)
class CoTraining:
    """Models start from at most ``labelled`` labelled documents, drawn by the hash of their ids.

    In each of ``rounds`` rounds both views judge every other document.  Of those it is at
    least ``confident`` of, a view hands ``handed`` on to the other, in the proportion of the
    labels and drawn evenly from the whole table.  About one labelled document in ``held_out`` is
    kept for calibration; features found in fewer than ``least_documents`` of the others aren't learned.
    """

    labelled: int = 12_000
    rounds: int = 3
    handed: int = 600
    confident: float = 0.95
    held_out: int = 5
    least_documents: int = 10


@dataclass
class Scorer:
    """Per target the weights of each view and the factors that fuse them."""

    weights: dict[str, list[np.ndarray]]
    factors: dict[str, np.ndarray]

    def score(self, target: str, views: list[Rows]) -> np.ndarray:
        constant, *factors = self.factors[target]
        return sigmoid(constant + sum(f * v.margins(w) for f, v, w in zip(factors, views, self.weights[target], strict=True)))


def _pack(hashes: np.ndarray) -> bytes:
    return np.concatenate([[0], np.unique(hashes % np.uint64(DIMENSIONS - 1)) + np.uint64(1)]).astype(np.int32).tobytes()


def word_features(text: str | None) -> bytes:
    return _pack(word_hashes((text or "").encode("utf-8", "surrogatepass").lower().translate(APART).split()))


def page_features(text: str | None, lang: str | None, source: str | None) -> bytes:
    raw = (text or "").encode("utf-8", "surrogatepass")
    n, lines = max(len(raw), 1), raw.count(b"\n") + 1
    share = lambda characters: int(20 * ((n - len(raw.translate(None, characters))) / n) ** 0.5)
    names = [f"lang {lang}", f"source {source}", f"size {n.bit_length()}", f"lines {lines.bit_length()}",
             f"line {(n // lines).bit_length()}", f"marks {share(MARKS)}", f"digits {share(b'0123456789')}",
             f"capitals {share(bytes(range(65, 91)))}", f"spaces {share(b' ')}"]
    return _pack(word_hashes([name.encode("utf-8", "surrogatepass") for name in names]))


def _features(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield batch[["doc_id"]].assign(
            words=[word_features(text) for text in batch["text"]],
            page=[page_features(*row) for row in zip(batch["text"], batch["lang"], batch["source"], strict=True)])


def _views(rows: pd.DataFrame) -> list[Rows]:
    return [Rows.of(list(rows[view])) for view in VIEWS]


def _scores(scorer: Scorer):
    def scores(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            views = _views(batch)
            yield batch[["doc_id"]].assign(**{target: scorer.score(target, views) for target in TARGETS})
    return scores


class Learner:
    """Both views' models of one target, with what each has learned from so far."""

    def __init__(self, views: list[Rows], labels: np.ndarray, settings: CoTraining):
        held = np.random.default_rng(0).random(len(labels)) < 1 / settings.held_out
        self.held = [view.take(np.flatnonzero(held)) for view in views], labels[held]
        self.rows = [view.take(np.flatnonzero(~held)).common(settings.least_documents) for view in views]
        self.labels = [labels[~held]] * 2
        self.weights = [fit(view, labels[~held]) for view in self.rows]
        yes = round(settings.handed * labels[~held].mean())
        self.handed = (settings.handed - yes, yes)

    def learn(self, view: int, rows: Rows, guesses: np.ndarray) -> None:
        """Go on fitting one view with documents that the other is sure of."""
        self.rows[view] = self.rows[view].and_also(rows)
        self.labels[view] = np.concatenate([self.labels[view], guesses])
        self.weights[view] = fit(self.rows[view], self.labels[view], self.weights[view], steps=15)

    def factors(self) -> np.ndarray:
        views, labels = self.held
        return fuse(np.column_stack([view.margins(w) for view, w in zip(views, self.weights, strict=True)]), labels)


def _confident(learners: dict[str, Learner], used: np.ndarray, confident: float):
    """Per task, the first documents by ``draw`` that a view is sure of, with the features that the
    other view will learn from."""
    models = {(target, view): (learner.weights[view].astype(np.float32), learner.handed)
              for target, learner in learners.items() for view in (0, 1)}
    needed = np.log(confident / (1 - confident))

    def sure(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best: dict[tuple[str, int, int], pd.DataFrame] = {}
        for batch in batches:
            batch = batch[~batch["doc_id"].isin(used)]
            views = _views(batch)
            for (target, view), (weights, handed) in models.items():
                margins = views[view].margins(weights)
                for guess, sign in enumerate((-1, 1)):
                    found = batch.loc[sign * margins >= needed, ["doc_id", "draw", VIEWS[1 - view]]].set_axis(
                        ["doc_id", "draw", "features"], axis=1)
                    key = target, 1 - view, guess
                    best[key] = pd.concat([best[key], found] if key in best else [found]).nsmallest(handed[guess], "draw")
        for (target, learns, guess), rows in best.items():
            yield rows.assign(target=target, learns=learns, guess=guess, most=models[target, 1 - learns][1][guess],
                              task=TaskContext.get().partitionId())
    return sure


def handed_on(features: DataFrame, learners: dict[str, Learner], used: np.ndarray, turn: int, settings: CoTraining) -> pd.DataFrame:
    """The documents that each view hands on in this round, out of all but the ``used`` ones."""
    sure = features.where("doc_id is not null").withColumn("draw", F.xxhash64("doc_id", F.lit(turn))).mapInPandas(
        _confident(learners, used, settings.confident),
        "doc_id long, draw long, features binary, target string, learns int, guess int, most int, task int")
    # Groups of tasks first choose among themselves, so that no task gets the candidates of all.
    for group in (["target", "learns", "guess", F.col("task") % 16], ["target", "learns", "guess"]):
        first = F.row_number().over(Window.partitionBy(*group).orderBy("draw", "doc_id"))
        sure = sure.withColumn("place", first).where(F.col("place") <= F.col("most"))
    return sure.select("doc_id", "features", "target", "learns", "guess").toPandas().sort_values("doc_id", kind="stable")


def train_scorer(features: DataFrame, labels: DataFrame, settings: CoTraining = CoTraining()) -> Scorer:
    """Fit both targets; only drawn and handed-on documents' features reach the driver.

    A target with fewer than ``held_out`` labels of either kind isn't learned: every document
    gets the labels' share, or one half if there are none.
    """
    marks = labels.where("doc_id is not null").groupBy("doc_id").agg(*[F.max(t).cast("double").alias(t) for t in TARGETS])
    drawn = stage(marks.where("quality is not null and toxic is not null").orderBy(F.xxhash64("doc_id"), "doc_id")
                  .limit(settings.labelled), scratch_path(features.sparkSession, "drawn"))
    sample = features.join(F.broadcast(drawn), "doc_id").toPandas().sort_values("doc_id", kind="stable")
    weights = {t: [np.zeros(DIMENSIONS, np.float32)] * 2 for t in TARGETS}
    factors, learners = {}, {}
    for target in TARGETS:
        known = sample[target].to_numpy()
        if min((known == 0).sum(), (known == 1).sum()) < settings.held_out:
            share = np.clip(known.mean() if len(known) else 0.5, 0.001, 0.999)
            factors[target] = np.array([np.log(share / (1 - share)), 0.0, 0.0])
        else:
            learners[target] = Learner(_views(sample), known, settings)
    used = sample["doc_id"].to_numpy()
    for turn in range(settings.rounds if learners else 0):
        given = handed_on(features, learners, used, turn, settings)
        for (target, view), rows in given.groupby(["target", "learns"]):
            learners[target].learn(view, Rows.of(list(rows["features"])), rows["guess"].to_numpy(float))
        used = np.union1d(used, given["doc_id"].to_numpy())
    for target, learner in learners.items():
        weights[target] = [w.astype(np.float32) for w in learner.weights]
        factors[target] = learner.factors()
    return Scorer(weights, factors)


def classify_documents(docs: DataFrame, labels: DataFrame, settings: CoTraining = CoTraining()) -> DataFrame:
    """One row per document: ``quality`` and ``toxic`` (probabilities) and ``kept`` (good and
    not toxic, at one half each).

    Needs ``doc_id``, ``text``, ``lang`` and ``source`` of documents and ``doc_id``, ``quality``
    and ``toxic`` (0 or 1) of labels; rows with a null label aren't learned from.  Null texts
    count as empty and are scored like others.  Repeated rows get equal scores.  Texts of any
    length are read once, whole; an empty table gives an empty result.
    """
    features = stage(docs.select("doc_id", "text", "lang", "source").mapInPandas(
        _features, "doc_id long, words binary, page binary"), scratch_path(docs.sparkSession, "features"))
    return features.mapInPandas(_scores(train_scorer(features, labels, settings)), "doc_id long, quality double, toxic double").withColumn(
        "kept", (F.col("quality") >= 0.5) & (F.col("toxic") < 0.5))
