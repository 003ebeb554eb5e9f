"""Document quality classifier: logistic regression on hashed word n-grams, trained with follow-the-regularised-leader.

Training uses FTRL-Proximal updates (McMahan et al. 2013). Shards of the labelled documents are trained in parallel and
their weights averaged, which also prevents overfitting to any single wrong label. Scoring requires no shuffle.
"""

import math
import string
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from tagtide.llm.words import iter_text_bytes, ngram_hashes, apply_text_udf, word_hashes
from tagtide.operators.columns import with_column_no_pushdown
from tagtide.workspace import checkpoint_with_count

# Word shapes preserve punctuation and map uppercase letters to A, digits to 0 and other letters to a.
_NON_ASCII = bytes(range(128, 256))
_WORD_SHAPE_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
    + _NON_ASCII,
    b"A" * 26 + b"0" * 10 + b"a" * (26 + len(_NON_ASCII)),
)
_REPEATED_WORD_HASH = np.uint64(0)

SparseVector = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class NgramFeatures:
    """Feature hasher that maps word and word-shape n-grams to 2 ** `bits` buckets.

    Shape features let signals such as all caps, symbols and repeated words generalise to words unseen in training.
    """

    bits: int = 20
    longest: int = 2

    @property
    def size(self) -> int:
        """The number of weights: one per bucket, followed by the intercept."""
        return 2**self.bits + 1

    def of(self, text: bytes) -> SparseVector:
        """Return bucket indices and the square roots of their relative frequencies, which L2-normalises each text."""
        words = word_hashes(text.split())
        shapes = ~word_hashes(text.translate(_WORD_SHAPE_TABLE).split())
        shapes[1:][words[1:] == words[:-1]] = _REPEATED_WORD_HASH
        hashes = np.concatenate(
            ngram_hashes(words, self.longest) + ngram_hashes(shapes, self.longest)
        )
        buckets, counts = np.unique(
            (hashes >> np.uint64(64 - self.bits)).astype(np.int32), return_counts=True
        )
        return np.append(buckets, 2**self.bits), np.append(
            np.sqrt(counts / max(1, len(hashes))), 1.0
        )


@dataclass(frozen=True)
class FtrlParams:
    """FTRL-Proximal hyperparameters: `alpha` and `beta` set per-weight learning rates; `l1` and `l2` regularise."""

    alpha: float = 1.0
    beta: float = 0.5
    l1: float = 0.1
    l2: float = 0.1
    epochs: int = 3

    def fit(
        self, examples: list[tuple[SparseVector, int]], num_features: int
    ) -> np.ndarray:
        """Train online on the examples in the given order and return the weights."""
        gradient_sums = np.zeros(num_features)
        squared_sums = np.zeros(num_features)
        for (buckets, values), label in examples * self.epochs:
            prev_squared_sums = squared_sums[buckets]
            weights = self._leader(gradient_sums[buckets], prev_squared_sums)
            gradient = (_sigmoid(weights @ values) - label) * values
            sigma = (
                np.sqrt(prev_squared_sums + gradient**2) - np.sqrt(prev_squared_sums)
            ) / self.alpha
            gradient_sums[buckets] += gradient - sigma * weights
            squared_sums[buckets] = prev_squared_sums + gradient**2
        return self._leader(gradient_sums, squared_sums)

    def _leader(
        self, gradient_sums: np.ndarray, squared_sums: np.ndarray
    ) -> np.ndarray:
        """Return the weights that minimise the cumulative regularised loss. Gradient sums within `l1` give exactly 0."""
        soft_thresholded = np.clip(gradient_sums, -self.l1, self.l1) - gradient_sums
        return soft_thresholded / (
            (self.beta + np.sqrt(squared_sums)) / self.alpha + self.l2
        )


@dataclass(frozen=True)
class QualityModel:
    """A trained classifier. The number of weights depends on the feature settings, not on the corpus size."""

    features: NgramFeatures
    weights: np.ndarray
    example_count: int

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new single-row Parquet table."""
        row = {
            **asdict(self.features),
            "weights": self.weights,
            "example_count": self.example_count,
        }
        spark.createDataFrame(pa.Table.from_pylist([row])).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        [row] = spark.read.parquet(path).toArrow().to_pylist()
        features = NgramFeatures(row["bits"], row["longest"])
        return cls(features, np.array(row["weights"], np.float32), row["example_count"])

    def score(self, spark: SparkSession, text: Column) -> Column:
        """Return the probability that the full text is high quality. Null and empty texts use only the intercept."""
        features = self.features
        broadcast_weights = spark.sparkContext.broadcast(self.weights)

        def predict_probability(content: bytes) -> float:
            buckets, values = features.of(content)
            return _sigmoid(broadcast_weights.value[buckets] @ values)

        return apply_text_udf(predict_probability, text, pa.float64())


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 32_000,
    shard_examples: int = 2_000,
    features: NgramFeatures = NgramFeatures(),
    optimiser: FtrlParams = FtrlParams(),
) -> QualityModel:
    """Train a model on `labels` (`doc_id`, `quality` 0 or 1) and the full `text` of the labelled documents.

    Up to `max_examples` labelled documents are sampled by id hash, and each task trains on about `shard_examples` of
    them. The model is independent of row order and partitioning.
    Labels that are null, conflict or have no matching document are ignored. Documents and labels are deduplicated.
    With no training examples, every text scores 0.5.
    """
    sampled_labels, example_count = checkpoint_with_count(
        _sample_labels(docs, labels, max_examples)
    )
    shard_count = max(1, math.ceil(example_count / shard_examples))

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("draw")
        examples = list(
            zip(
                map(features.of, iter_text_bytes(shard["text"])),
                shard["quality"].to_pylist(),
            )
        )
        shard_weights = optimiser.fit(examples, features.size)
        return pa.table(
            {
                "bucket": np.flatnonzero(shard_weights),
                "weight": shard_weights[shard_weights != 0],
            }
        )

    weight_sums = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("draw", "quality")
        .agg(F.max("text").cast("binary").alias("text"))
        .withColumn("shard", pmod("draw", lit(shard_count)).cast("int"))
        .repartitionById(shard_count, "shard")
        .groupBy("shard")
        .applyInArrow(train_shard, "bucket long, weight double")
        .groupBy("bucket")
        # Sum as decimals so the result does not depend on summation order.
        .agg(
            F.sum(col("weight").cast("decimal(18, 12)")).cast("double").alias("weight")
        )
        .toArrow()
    )
    weights = np.zeros(features.size, np.float32)
    weights[weight_sums["bucket"].to_numpy()] = (
        weight_sums["weight"].to_numpy() / shard_count
    )
    return QualityModel(features, weights, example_count)


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.7
) -> DataFrame:
    """Add a quality `score` and a `predicted` label: 1 if the score is at least `threshold`, otherwise 0.

    The score depends only on the full text, with null treated as empty, so identical texts get identical scores.
    Duplicate rows and rows with a null id are kept. Existing `score` and `predicted` columns are overwritten, and
    empty input produces empty output.
    """
    scored = with_column_no_pushdown(
        docs.drop("score"), "score", model.score(docs.sparkSession, col("text"))
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.7
) -> DataFrame:
    """Return the rows that score at least `threshold`, unchanged. A model trained on no examples keeps all rows."""
    return (
        docs.filter(model.score(docs.sparkSession, col("text")) >= threshold)
        if model.example_count
        else docs
    )


def _sample_labels(docs: DataFrame, labels: DataFrame, max_examples: int) -> DataFrame:
    return (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"), F.max("quality").alias("highest"))
        .filter(col("quality") == col("highest"))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .select("doc_id", "quality", xxhash64("doc_id").alias("draw"))
        .orderBy("draw")
        .limit(max_examples)
    )


def _sigmoid(margin: float) -> float:
    return 0.5 + 0.5 * math.tanh(margin / 2)
