"""A quality score for documents: boosted trees over counts of the whole text.

Only the text is looked at. Null and empty texts get a score like any other
(all their counts are 0). Labels that are null teach nothing; without any
usable label every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dabbalake.llm import boosted_trees, stats, words
from dabbalake.llm.tables import in_sample
from dabbalake.session import new_work_dir

#: Labelled documents that the trees are fitted to, about; fewer if fewer are labelled.
TRAINING_ROWS = 20_000


def describe(found: stats.Documents) -> np.ndarray:
    """One row of features per document: sizes, then shares that don't depend on length."""
    n, chars, size = np.maximum(found.n_words, 1), np.maximum(found.word_chars, 1), np.maximum(found.n_bytes, 1)
    lines = found.lines
    rows = len(found.n_words)
    full = lines.n_words > 0
    n_lines = np.maximum(np.bincount(lines.document[full], minlength=rows), 1)
    well = np.bincount(lines.document[full & lines.ends_well], minlength=rows)
    count = found.counts
    letters = np.maximum(count["upper"] + count["lower"], 1)
    columns = [
        np.log1p(found.n_words), np.log1p(n_lines), chars / n, found.n_distinct_words / n, found.n_repeat_words / n, found.n_dup_lines / n_lines,
        well / n_lines, n / n_lines, count["upper"] / letters, (size - chars) / size,
        *(count[name] / n for name in ("symbols", "digits", "exclamation", "pipes", "commas", "stops", "brackets")),
    ]
    return np.stack(columns, axis=1).astype(np.float32)


def features(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """doc_id and the feature vector of each row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in words.chunks(batch.column(1)):
                x = describe(stats.count(data, offsets))
                edges = pa.array(np.arange(len(x) + 1) * x.shape[1], pa.int32())
                names = batch.column(0).slice(first, end - first).cast(pa.int64())
                yield pa.RecordBatch.from_arrays([names, pa.ListArray.from_arrays(edges, pa.array(x.ravel()))], ["doc_id", "features"])

    return docs.select(docs[id_column], docs[text_column]).mapInArrow(run, "doc_id long, features array<float>")


def train(described: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> boosted_trees.Trees | None:
    """Fits to about ``max_rows`` labelled documents (doc_id, quality), chosen by a hash of their id.

    A document with several labels counts once for each.
    """
    known = labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", F.col("quality").cast("int").alias("quality"))
    known = known.where(in_sample(max_rows / max(known.count(), 1), "doc_id"))
    rows = described.join(known, "doc_id").toPandas().sort_values(["doc_id", "quality"])
    if rows["quality"].nunique() < 2:
        return None
    return boosted_trees.fit(np.stack(rows["features"].to_numpy()).astype(np.float32), rows["quality"].to_numpy(dtype=np.float64))


def score(described: DataFrame, trees: boosted_trees.Trees | None) -> DataFrame:
    """doc_id and score (0 to 1, higher is better) for each row of ``features``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(1)
            x = np.asarray(column.flatten(), dtype=np.float32).reshape(len(column), -1) if len(column) else np.zeros((0, 1), np.float32)
            found = trees.predict(x) if trees else np.full(len(column), 0.5)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found)], ["doc_id", "score"])

    return described.select("doc_id", "features").mapInArrow(run, "doc_id long, score double")


def stored_features(docs: DataFrame) -> DataFrame:
    """``features`` written once in the shared folder, for training and scoring."""
    path = new_work_dir(docs.sparkSession, "features")
    features(docs).write.parquet(path)
    return docs.sparkSession.read.parquet(path)
