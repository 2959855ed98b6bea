"""Select documents that resemble labelled good documents using importance resampling.

Two bag-of-n-gram models are fitted over hashed unigrams and bigrams, one on the good documents (the
target) and one on the whole corpus (Xie et al., 2023). A document's weight is its likelihood ratio.
Taking the top k log weights after adding Gumbel noise gives a sample without replacement in
proportion to the weights.

The ratio is normalised to a fixed passage length to avoid length bias. Words that are extremely
unlikely in the target (see `foreign_words`) incur an additional penalty. The penalty is not
normalised by length, so it is not diluted in long texts.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    log,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from wardwatch.llm.arrays import Texts, Words, chunk_batches, mix64
from wardwatch.llm.corpus import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    doc_id,
    filter_by_row_keys,
    row_key,
    resolve_labels,
    text_or_empty,
)
from wardwatch.llm.foreign_words import (
    ForeignWords,
    chernoff_exponent,
    select_family_representatives,
    word_cells,
)
from wardwatch.llm.steps import Batches, map_batches, stored, materialize_with_counts
from wardwatch.operators.quantiles import column_quantiles

_HOLDOUT_FRACTION = 0.25
# Maximum counts packed into one shuffle row. Each row uses the smallest dtype that fits its values.
_COUNTS_PER_ROW = 4096
_COUNTS_SCHEMA = "first long, width long, counts binary"


@dataclass(frozen=True)
class ResamplingSettings:
    """Settings for model fitting and sampling.

    `keep` is the sample size k. If it is None, k is the number of documents above the weight
    threshold that best separates good from bad holdout documents, where dropping a good document
    costs `caution` times as much as keeping a bad one. At most `max_labels` labelled ids are
    sampled by hash and broadcast. Log weights are normalised to a passage of `passage_features`
    n-grams. `foreign_penalty` is subtracted from the log weight if a text's foreign word count is
    improbably high compared with good holdout documents.
    """

    keep: int | None = None
    caution: float = 10.0
    max_labels: int = 500_000
    bucket_bits: int = 20
    pseudo_count: float = 16.0
    passage_features: int = 512
    foreign_penalty: float = 100.0
    seed: int = 0


def importance_sample(
    docs: DataFrame,
    labels: DataFrame,
    settings: ResamplingSettings = ResamplingSettings(),
) -> DataFrame:
    """Return `doc_id`, word counts, `log_weight`, `sampling_key` and `kept` for each input row.

    A document is good if `labels` gives it `quality` 1 and does not mark it `toxic`; a null quality
    is treated as unlabelled. A null or blank text has null weights and is never kept. Duplicate
    rows share a sampling key and are kept or dropped together. If `keep` is unset and the holdout
    set does not contain both classes, all documents with at least one word are kept.
    """
    return _sample(docs, labels, settings).drop(*ROW_KEY)


def filter_by_importance(
    docs: DataFrame,
    labels: DataFrame,
    settings: ResamplingSettings = ResamplingSettings(),
) -> DataFrame:
    """Return the rows of `docs` that `importance_sample` keeps."""
    return filter_by_row_keys(docs, _sample(docs, labels, settings).filter("kept"))


def _sample(
    docs: DataFrame, labels: DataFrame, settings: ResamplingSettings
) -> DataFrame:
    is_good = expr(
        "CASE WHEN quality IS NOT NULL THEN quality = 1 AND NOT toxic <=> 1 END"
    )
    label_sample = (
        resolve_labels(labels, is_good)
        .orderBy(xxhash64("order_id"))
        .limit(settings.max_labels)
    )
    label_sample = broadcast(stored(label_sample, "label-sample"))
    texts = docs.select(*row_key(), doc_id(), text_or_empty())
    # Split by id: holding out all copies of a common good text would make its words look foreign.
    is_holdout = pmod(F.hash("order_id"), lit(1000)) < 1000 * _HOLDOUT_FRACTION

    models = _fit_models(_with_roles(texts, label_sample.filter(~is_holdout)), settings)
    broadcast_models = docs.sparkSession.sparkContext.broadcast(models)
    schema = f"{ROW_KEY_SCHEMA}, doc_id long, n_words long, n_foreign long, log_weight double"
    weights = map_batches(texts, _compute_weights, schema, broadcast_models, settings)
    weights, _, n_scored = materialize_with_counts(
        weights, "weights", col("log_weight").isNotNull()
    )

    holdout = weights.filter(is_holdout & col("log_weight").isNotNull()).join(
        label_sample, "order_id"
    )
    penalty = settings.foreign_penalty * _has_excess_foreign_words(
        holdout, settings.caution
    ).cast("int")
    log_weight = col("log_weight") - penalty
    k = settings.keep
    if k is None:
        k = weights.filter(
            log_weight >= _find_best_threshold(holdout, log_weight, settings.caution)
        ).count()

    uniform = (
        shiftrightunsigned(xxhash64(*ROW_KEY, lit(settings.seed)), 12) + 0.5
    ) / 2.0**52
    score_columns = {
        "log_weight": log_weight,
        "sampling_key": log_weight - log(-log(uniform)),
    }
    scored = weights.withColumns(score_columns)
    return scored.withColumn(
        "kept", coalesce(_is_in_top_k(scored, k, n_scored), lit(False))
    )


def _with_roles(texts: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each `text` with a `good` flag.

    The flag is true for target texts, false for representatives of bad texts, and null otherwise.
    """
    negatives = select_family_representatives(
        texts.join(labels.filter("NOT good"), "order_id")
    ).distinct()
    roles = labels.filter("good").union(negatives.withColumn("good", lit(False)))
    roles = broadcast(stored(roles, "label-roles"))
    return texts.join(roles, "order_id", "left").select("text", "good")


def _fit_models(
    texts: DataFrame, settings: ResamplingSettings
) -> tuple[np.ndarray, ForeignWords]:
    """Fit the per-bucket target-to-corpus log probability ratios and the foreign word model."""
    n_buckets = 1 << settings.bucket_bits
    partial_counts = map_batches(
        texts, _count_features, _COUNTS_SCHEMA, settings.bucket_bits
    )
    total_counts = map_batches(
        partial_counts.repartition("first"), _sum_counts, _COUNTS_SCHEMA
    )
    counts = _zero_counts(n_buckets)
    for start, width, packed in total_counts.collect():
        chunk = np.frombuffer(packed, f"<u{width}")
        counts[start : start + len(chunk)] = chunk
    ngram_counts, sketch = np.split(counts.reshape(-1, 2), [n_buckets])
    non_target, target = ngram_counts.T
    # Scaling the corpus down to the target's size smooths both models equally.
    expected = (non_target + target) * (target.sum() / max(ngram_counts.sum(), 1))
    ratios = (target + settings.pseudo_count) / (expected + settings.pseudo_count)
    return np.log(ratios).astype(np.float32), ForeignWords.from_counts(sketch)


def _has_excess_foreign_words(holdout: DataFrame, false_negative_cost: float) -> Column:
    """Flag texts with significantly more foreign words than a good text of the same length."""
    positives = (
        holdout.filter("good").select("text_hash", "n_foreign", "n_words").distinct()
    )
    anomaly_score = chernoff_exponent(
        positives.selectExpr("sum(n_foreign) / sum(n_words)").first()[0] or 0.0
    )
    return -anomaly_score < _find_best_threshold(
        holdout, -anomaly_score, false_negative_cost
    )


def _find_best_threshold(
    holdout: DataFrame, score: Column, false_negative_cost: float
) -> float:
    """Return the `score` threshold that minimises misclassification cost on the holdout set.

    Texts scoring below the threshold are classified as bad. Duplicate texts are counted once.
    """
    per_label = holdout.groupBy("order_id", "good").agg(
        F.min(score).alias("merit"), F.min("text_hash").alias("text")
    )
    table = (
        per_label.dropna().toArrow().group_by(["text", "merit", "good"]).aggregate([])
    )
    scores, score_indices = np.unique(table["merit"].to_numpy(), return_inverse=True)
    is_good = table["good"].to_numpy()
    gains = np.cumsum(
        np.bincount(score_indices, np.where(is_good, -false_negative_cost, 1.0))
    )[:-1]
    if not is_good.any() or gains.max(initial=0) <= 0:
        return -np.inf
    # Place the threshold so each side's margin is proportional to its smoothed standard deviation.
    below, above = np.split(scores, [gains.argmax() + 1])
    return float(
        np.average([below[-1], above[0]], weights=[above.std() + 1, below.std() + 1])
    )


def _is_in_top_k(scored: DataFrame, k: int, n_scored: int) -> Column:
    """Flag rows whose sampling key is among the `k` largest of the `n_scored` non-null keys."""
    key = col("sampling_key")
    if not 0 < k < n_scored:
        return key.isNotNull() & lit(k > 0)
    quantile = (n_scored - k - 0.5) / (n_scored - 1)
    return key >= column_quantiles(scored, ["sampling_key"], quantile)["sampling_key"]


def _features(words: Words, bucket_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and text index of every unigram and bigram."""
    bigrams, bigram_starts = words.grams(2)
    buckets = np.append(words.hashes, mix64(bigrams)) >> (64 - bucket_bits)
    return buckets.view(np.int64), np.append(words.owners, words.owners[bigram_starts])


def _zero_counts(n_buckets: int) -> np.ndarray:
    """Return a zeroed flat array of (non-target, target) count pairs.

    It holds one pair per n-gram bucket, followed by twice as many pairs for the word sketch cells.
    """
    return np.zeros(2 * 3 * n_buckets, np.uint64)


def _count_features(batches: Batches, bucket_bits: int) -> Batches:
    n_buckets, one = 1 << bucket_bits, np.uint64(1)
    counts = _zero_counts(n_buckets)
    for batch in chunk_batches(batches):
        buckets, text_ids = _features(Texts(batch["text"]).words(), bucket_bits)
        np.add.at(
            counts,
            2 * buckets + np.asarray(batch["good"].fill_null(False))[text_ids],
            one,
        )
        texts, is_good = batch.drop_null().columns
        cells, text_ids = word_cells(texts, Texts(texts).words(), 2 * n_buckets)
        np.add.at(
            counts,
            (2 * (n_buckets + cells) + np.asarray(is_good)[text_ids]).ravel(),
            one,
        )
    starts = range(0, len(counts), _COUNTS_PER_ROW)
    yield from _counts_to_batches(
        {start: counts[start : start + _COUNTS_PER_ROW] for start in starts}
    )


def _sum_counts(batches: Batches) -> Batches:
    sums = {}
    for batch in chunk_batches(batches, column="counts"):
        for start, width, packed in zip(*batch.to_pydict().values()):
            sums[start] = sums.get(start, np.uint64(0)) + np.frombuffer(
                packed, f"<u{width}"
            )
    yield from _counts_to_batches(sums)


def _counts_to_batches(chunks: dict[int, np.ndarray]) -> Batches:
    rows = []
    for start, counts in chunks.items():
        if max_count := counts.max():
            downcast = counts.astype(np.min_scalar_type(max_count))
            rows.append(
                {
                    "first": start,
                    "width": downcast.itemsize,
                    "counts": downcast.tobytes(),
                }
            )
    if rows:
        yield pa.RecordBatch.from_pylist(rows)


def _compute_weights(
    batches: Batches, models: Broadcast, settings: ResamplingSettings
) -> Batches:
    log_ratios, foreign_words = models.value
    for batch in chunk_batches(batches):
        words = Texts(batch["text"]).words()
        buckets, text_ids = _features(words, settings.bucket_bits)
        counts = np.bincount(text_ids, minlength=len(batch))
        means = np.bincount(text_ids, log_ratios[buckets], len(batch)) / np.maximum(
            counts, 1
        )
        yield pa.record_batch(
            {
                **{name: batch[name] for name in (*ROW_KEY, "doc_id")},
                "n_words": words.counts,
                "n_foreign": foreign_words.count_in(batch["text"], words),
                "log_weight": pa.array(
                    settings.passage_features * means, mask=counts == 0
                ),
            }
        )
