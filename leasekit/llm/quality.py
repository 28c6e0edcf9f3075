"""Quality of documents, by co-training on their text and on their metadata.

Two classifiers see different sides of a document: one its words and how its text
is made up, the other its language, source and length.  Both start from labelled
documents.  In each round, each labels the unlabelled documents that it is sure
of, and the other learns from them.  At the end both are calibrated on labelled
documents they haven't seen, and their evidence is added up.

The start is fitted to a bounded sample of labelled documents.  All unlabelled ones
take part in the rounds: what the classifiers see of a document is written once as a
few numbers, and a round adds up slopes where these lie.  Texts are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leasekit.llm.text import slices, words
from leasekit.session import work_dir

LABELLED_ROWS = 6_000
ROUNDS = 6
SURE = 0.98
HASHED = 64
SCORED_BYTES = 2 << 20


def text_view(texts: pa.Array) -> np.ndarray:
    """One row for each text: shares of hashed words, of kinds of bytes and of repeated, long and capital words."""
    distinct, numbers, bounds = words(texts)
    # The make-up of each distinct word, then summed over the words of a text.
    ends = np.cumsum(np.asarray(pc.binary_length(distinct), np.int64)) if len(distinct) else np.zeros(0, np.int64)
    data = np.frombuffer("".join(distinct.to_pylist()).encode(), np.uint8)
    kinds = np.zeros(256, np.int64)
    for kind, chars in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,",
                                  b"!", b"|", b"#$%&*", bytes(range(128, 256))), 1):
        kinds[list(chars)] = kind
    starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    made = np.stack([np.add.reduceat(np.append(kinds[data] == kind, False), starts) if len(starts) else np.zeros(0)
                     for kind in range(9)], axis=1).astype(np.float64)
    letters = made[:, 1] + made[:, 2] + made[:, 8]
    made = np.column_stack([made, made[:, 2] > np.maximum(1, letters / 2), ends - starts > 14, letters == 0])
    count = np.diff(bounds)
    owner = np.repeat(np.arange(len(count)), count)
    # One kind at a time, so that memory holds one number for each word of the slice.
    sums = np.column_stack([np.bincount(owner, column[numbers], len(count)) for column in made.T])
    again = np.concatenate([[0], np.cumsum(np.append(False, numbers[1:] == numbers[:-1]))]) if len(numbers) else np.zeros(1)
    kept = np.unique(owner * (len(distinct) + 1) + numbers) // (len(distinct) + 1)
    different = np.bincount(kept, minlength=len(count))
    size, n = np.maximum(sums[:, :9].sum(axis=1), 1), np.maximum(count, 1)
    shares = np.column_stack([sums[:, :9] / size[:, None], sums[:, 9:] / n[:, None],
                              (again[bounds[1:]] - again[bounds[:-1]]) / n, different / n])
    places = np.array([xxhash.xxh32_intdigest(word) % HASHED for word in distinct.to_pylist()], np.int64)
    hashed = np.bincount(owner * HASHED + places[numbers], minlength=len(count) * HASHED).reshape(-1, HASHED)
    return np.column_stack([np.sqrt(np.maximum(shares, 0)), np.log1p(count) / 10, different / n * np.log1p(count) / 10,
                            np.sqrt(hashed / n[:, None])])


def metadata_view(batch: pa.RecordBatch) -> np.ndarray:
    """One row for each document: hashed language and source, and the recorded length."""
    view = np.zeros((batch.num_rows, HASHED + 3))
    rows = np.arange(batch.num_rows)
    for name in ("lang", "source"):
        values = pc.fill_null(pc.cast(batch.column(name), pa.string()), "").dictionary_encode()
        places = [xxhash.xxh32_intdigest(f"{name}={v}") % HASHED for v in values.dictionary.to_pylist()]
        view[rows, np.array(places, np.int64)[np.asarray(values.indices)]] = 1
    length = np.log1p(np.maximum(pc.fill_null(batch.column("n_chars"), 0).to_numpy(zero_copy_only=False), 0))
    view[:, HASHED:] = np.column_stack([length / 10, (length / 10) ** 2, length < 4])
    return view


@dataclass
class Logistic:
    """Logistic regression on scaled features, fitted by Newton steps."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, view: np.ndarray, labels: np.ndarray, mean: np.ndarray | float = 0.0, scale: np.ndarray | float = 1.0,
            steps: int = 12) -> Logistic:
        model = cls(mean, scale, np.zeros(view.shape[1] + 1))
        for _ in range(steps):
            model = model.improved(model.slopes(view, labels))
        return model

    def odds(self, view: np.ndarray) -> np.ndarray:
        return np.clip((view - self.mean) / self.scale @ self.weights[:-1] + self.weights[-1], -30, 30)

    def slopes(self, view: np.ndarray, labels: np.ndarray, careful: bool = False) -> np.ndarray:
        """The first and second slopes of the likelihood, as one array that may be summed over rows.

        A ``careful`` second slope is the steepest there can be, with which no step goes too far.
        """
        x = np.column_stack([(view - self.mean) / self.scale, np.ones(len(view))])
        p = 1 / (1 + np.exp(-np.clip(x @ self.weights, -30, 30)))
        bend = np.full(len(x), 0.25) if careful else p * (1 - p) + 1e-6
        return np.vstack([x.T @ (labels - p), (x * bend[:, None]).T @ x])

    def improved(self, slopes: np.ndarray, ridge: float = 1.0) -> Logistic:
        """The classifier after one Newton step."""
        penalty = np.full(len(self.weights), ridge)
        penalty[-1] = 1e-3
        step = np.linalg.solve(slopes[1:] + np.diag(penalty), slopes[0] - penalty * self.weights)
        return Logistic(self.mean, self.scale, self.weights + step)


@dataclass
class CoTrained:
    """Both classifiers, and how much each one's log odds count."""

    text: Logistic
    metadata: Logistic
    joint: Logistic

    def score(self, views: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        """The probability that each document is good."""
        both = np.column_stack([self.text.odds(views[0]), self.metadata.odds(views[1])])
        return 1 / (1 + np.exp(-self.joint.odds(both)))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1).astype(np.float64)


def document_views(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Write ``doc_id, text, metadata, quality`` of all documents: what both classifiers see, and the label or null."""

    def view(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, max_bytes=SCORED_BYTES):
            found = [pa.array(list(x.astype(np.float32)), pa.list_(pa.float32()))
                     for x in (text_view(batch.column("text")), metadata_view(batch))]
            yield pa.record_batch([batch.column("doc_id"), *found], ["doc_id", "text", "metadata"])

    labels = labels.filter("quality IS NOT NULL").groupBy("doc_id").agg(F.min("quality").cast("int").alias("quality"))
    path = work_dir(docs.sparkSession, "quality")
    (docs.select("doc_id", "text", "lang", "source", "n_chars")
     .mapInArrow(view, "doc_id long, text array<float>, metadata array<float>")
     .join(labels, "doc_id", "left").write.parquet(path))
    return docs.sparkSession.read.parquet(path)


def _summed(views: DataFrame, measure: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray | float:
    """The sum over all documents of what ``measure`` gives for a batch of both views; 0 without any."""

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(measure(_matrix(b.column("text")), _matrix(b.column("metadata"))) for b in batches if b.num_rows)
        if isinstance(total, np.ndarray):
            yield pa.record_batch([pa.array([TaskContext.get().partitionId() % 32], pa.int32()),
                                   pa.array([total.tobytes()], pa.binary())], ["part", "total"])

    def merge(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x.as_buffer()) for x in table["total"])
        return pa.table([table["part"][:1], pa.array([total.tobytes()], pa.binary())], ["part", "total"])

    schema = "part int, total binary"
    parts = views.select("text", "metadata").mapInArrow(add, schema).groupBy("part").applyInArrow(merge, schema)
    return sum(np.frombuffer(row.total) for row in parts.collect())  # 32 rows at most


def co_train(views: DataFrame, labelled_rows: int = LABELLED_ROWS, rounds: int = ROUNDS, sure: float = SURE) -> CoTrained | None:
    """Fit both classifiers to the rows of ``document_views``.

    They start from up to ``labelled_rows`` labelled documents, taken by hash; every
    fifth is kept for calibration.  In each round both take a step on these and on
    every unlabelled document that the other is sure of, with a calibrated probability
    of ``sure``.  Together the latter count as much as the labelled ones at most, so
    results don't depend on how many there are.  Without both good and bad labelled
    documents there is nothing to learn, and the result is None.
    """
    sample = (views.filter("quality IS NOT NULL").orderBy(F.xxhash64("doc_id"), "doc_id", "text", "metadata")
              .limit(labelled_rows).toPandas())
    labels = sample["quality"].to_numpy(np.float64)
    if min(np.sum(labels == 0), np.sum(labels == 1)) < 5:
        return None
    seen = [np.stack(sample[name]).astype(np.float64) for name in ("text", "metadata")]
    moments = _summed(views, lambda *both: np.concatenate([f(x) for x in both for f in (
        lambda x: [len(x)], lambda x: x.sum(axis=0), lambda x: (x * x).sum(axis=0))]))
    held, models = np.arange(len(labels)) % 5 == 0, []
    for view in seen:
        size, (n, *sums) = view.shape[1], moments[:2 * view.shape[1] + 1]
        moments = moments[2 * size + 1:]
        mean, square = np.array(sums[:size]) / n, np.array(sums[size:]) / n
        models.append(Logistic.fit(view[~held], labels[~held], mean, np.sqrt(np.maximum(square - mean ** 2, 0)) + 1e-3))
    limit = np.log(sure / (1 - sure))
    unlabelled = views.filter("quality IS NULL")
    for _ in range(rounds):
        # How far each classifier may be trusted shows on documents that it hasn't learned from.
        trust = [Logistic.fit(model.odds(view[held])[:, None], labels[held]) for model, view in zip(models, seen)]

        def lessons(*both: np.ndarray, models: list[Logistic] = models, trust: list[Logistic] = trust) -> np.ndarray:
            found = []
            for model, view, other, trusted, shown in zip(models, both, models[::-1], trust[::-1], both[::-1]):
                odds = trusted.odds(other.odds(shown)[:, None])
                certain = np.abs(odds) > limit
                found += [[certain.sum()], model.slopes(view[certain], odds[certain] > 0, careful=True).ravel()]
            return np.concatenate(found)

        told, better = _summed(unlabelled, lessons), []
        for model, view in zip(models, seen):
            slopes, size = model.slopes(view[~held], labels[~held], careful=True), len(model.weights)
            if isinstance(told, np.ndarray):
                n, more, told = told[0], told[1:size * (size + 1) + 1], told[size * (size + 1) + 1:]
                slopes = slopes + more.reshape(slopes.shape) * min(1.0, np.sum(~held) / max(n, 1))
            better.append(model.improved(slopes))
        models = better
    both = np.column_stack([model.odds(view[held]) for model, view in zip(models, seen)])
    return CoTrained(*models, Logistic.fit(both, labels[held]))


def fit_quality(docs: DataFrame, labels: DataFrame) -> CoTrained | None:
    """Co-train on all of ``docs``; ``labels`` holds ``doc_id, quality``, and of different labels the lower counts."""
    return co_train(document_views(docs, labels))


def with_quality(docs: DataFrame, model: CoTrained | None, name: str = "quality_score") -> DataFrame:
    """Add the probability that a document is good as a column called ``name``, in place of one with that name.

    Null texts count as empty, null metadata as missing.  Without a model all
    scores are null.
    """
    if model is None:
        return docs.withColumn(name, F.lit(None).cast("double"))
    docs = docs.drop(name)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, max_bytes=SCORED_BYTES):
            found = model.score((text_view(batch.column("text")), metadata_view(batch)))
            yield pa.record_batch([*batch.columns, pa.array(found)], [*batch.schema.names, name])

    schema = docs.select(*docs.columns, F.lit(0.0).alias(name)).schema
    return docs.mapInArrow(score, schema)


def scored_views(views: DataFrame, model: CoTrained | None) -> DataFrame:
    """``doc_id, quality_score`` of the rows of ``document_views``; without a model all scores are null."""
    if model is None:
        return views.select("doc_id", F.lit(None).cast("double").alias("quality_score"))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = model.score((_matrix(batch.column("text")), _matrix(batch.column("metadata"))))
                yield pa.record_batch([batch.column("doc_id"), pa.array(found)], ["doc_id", "quality_score"])

    return views.select("doc_id", "text", "metadata").mapInArrow(score, "doc_id long, quality_score double")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality score of every document, and whether it is kept."""
    views = document_views(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return scored_views(views, co_train(views)).withColumn("kept", F.expr("quality_score IS NULL OR quality_score >= 0.5"))


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the classifier doesn't reject, with their own columns whatever they are called.

    Null and empty texts are scored like others, and repeated rows alike.
    """
    model, score = fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")), "_".join(["score", *docs.columns])
    return with_quality(docs, model, score).filter(F.coalesce(F.col(score) >= 0.5, F.lit(True))).select(*docs.columns)
