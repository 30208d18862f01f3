"""A toxicity classifier trained with positive-unlabelled (PU) learning.

Moderation confirms some toxic documents but never certifies clean ones, so no negatives are used.
Features are the words and word prefixes that are far more frequent in confirmed documents than in
the corpus. The full corpus is partitioned into shards. Each shard trains a classifier against the
confirmed documents with the non-negative risk from `pu_learning`, and the parameters are averaged.
Texts are deduplicated throughout so that copies of a toxic text don't make its words look common.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.llm.batches import (
    rebatch_by_size,
    flatten_list_array,
    hash_strings,
    find_sorted_indices,
    lengths_to_parent_indices,
    split_words,
    to_list_array,
)
from lakemart.llm.execution import (
    Materializer,
    broadcast_if_small,
    intermediate_tables,
    unused_column_name,
)
from lakemart.llm.pu_learning import (
    SparseExamples,
    estimate_prior,
    train,
    init_parameters,
)
from lakemart.runtime import repartition_if_small

MAX_CONFIRMED = 20_000
THRESHOLD = 0.5
# Assumed fraction of toxic documents when it can't be estimated from labels or word frequencies.
DEFAULT_PRIOR = 0.1

_PREFIX_LENGTHS = (4, 5)
# Minimum log-likelihood ratio and enrichment for a word to be selected as a feature.
_MIN_EVIDENCE, _MIN_ENRICHMENT = 1.5, 0.1
# Feature values are counts per this many words, smoothed by adding as many to each text's length.
_LENGTH_NORM_WORDS = 100
_DOCUMENTS_PER_SHARD = 20_000
_BLOCK_BYTES = 4 << 20
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_UNICODE_PUNCTUATION = "¡¿«»„“”‚‘’…–—"


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted feature hashes, and their weights followed by the bias."""

    features: np.ndarray
    parameters: np.ndarray


def fit_toxicity(
    docs: DataFrame,
    confirmed: DataFrame,
    prior: float | None = None,
    max_confirmed: int = MAX_CONFIRMED,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ToxicityModel:
    """Fit a model on all `docs`, given the `confirmed` toxic ids and the toxic fraction `prior`.

    Duplicate texts count once in the corpus, the confirmed documents and `prior`. At most
    `max_confirmed` distinct confirmed texts are used, sampled by a hash of each text's minimum
    confirmed id. Null, duplicate and unknown confirmed ids are ignored. Null text is treated as
    empty. If no features are selected, every text scores `prior`, capped below 0.5 so that the bias
    alone never classifies a text as toxic. If omitted, `prior` is estimated from how much more
    frequent the most predictive word is in the confirmed texts than in the corpus.

    Every word and prefix in at least two confirmed texts is evaluated, and all with enough evidence
    become features. Model size is therefore bounded only by the vocabulary of the confirmed texts.
    """
    if prior is not None and not 0 < prior < 1:
        raise ValueError(
            "The share of toxic documents must lie strictly between 0 and 1"
        )
    rows = docs.select(
        F.col(id_column).alias("id"), _or_empty(text_column).alias("text")
    )
    texts = repartition_if_small(rows)

    with intermediate_tables(docs.sparkSession, "toxicity") as materialize:
        digests = materialize(rows.select("id", F.xxhash64("text").alias("digest")))
        confirmed_digests = digests.join(
            confirmed.select(F.col(id_column).alias("id")), "id", "left_semi"
        )
        canonical_ids = (
            confirmed_digests.groupBy("digest")
            .agg(F.min("id").alias("id"))
            .select("id")
            .distinct()
        )
        sampled_ids = canonical_ids.orderBy(F.xxhash64("id")).limit(max_confirmed)
        sampled_docs = (
            rows.join(F.broadcast(sampled_ids), "id")
            .groupBy("id")
            .agg(F.max("text").alias("text"))
        )
        positives = materialize(sampled_docs.select("text").distinct())
        corpus = _deduplicate_texts(materialize, texts, digests)
        num_docs = digests.select("digest").distinct().count()
        num_positives = positives.count()
        confirmed_fraction = num_positives / max(num_docs, 1)
        candidates, observed, expected = _find_enriched_features(
            materialize, positives, corpus, confirmed_fraction
        )
        prior = (
            prior or estimate_prior(observed, expected, num_positives) or DEFAULT_PRIOR
        )
        selected_idx, scales = _select_features(observed, expected, prior)
        features = candidates[selected_idx]
        if not len(features):
            return ToxicityModel(features, init_parameters(0, prior))
        positive_examples = _to_sparse_examples(
            _to_sparse_vectors(positives, features).toArrow()
        )
        broadcast_positives = docs.sparkSession.sparkContext.broadcast(
            vars(positive_examples)
        )

        def train_shard(shard: pa.Table) -> pa.Table:
            parameters = train(
                SparseExamples(**broadcast_positives.value),
                _to_sparse_examples(shard),
                prior,
                scales,
            )
            return pa.table({"slot": np.arange(len(parameters)), "value": parameters})

        num_shards = math.ceil(num_docs / _DOCUMENTS_PER_SHARD)
        sharded = corpus.select(
            F.pmod(F.xxhash64("text"), F.lit(num_shards)).alias("shard"), "text"
        )
        vectors_by_shard = _to_sparse_vectors(sharded, features).groupBy("shard")
        shard_parameters = vectors_by_shard.applyInArrow(
            train_shard, "slot long, value double"
        )
        mean_parameters = (
            shard_parameters.groupBy("slot")
            .agg(F.avg("value").alias("value"))
            .toArrow()
            .sort_by("slot")
        )
    return ToxicityModel(features, np.asarray(mean_parameters["value"]))


def fit_from_labels(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Run `fit_toxicity` using a reviewed sample with columns `doc_id` and `toxic` (1, 0 or null).

    Rows labelled 1 are the confirmed positives. Rows labelled 0 are only used to estimate the
    prior, which is smoothed towards `DEFAULT_PRIOR`. If no row is labelled 0, the labels are not
    treated as a sample and the prior is estimated from the texts instead. Duplicate texts count
    once, as toxic if any copy is labelled toxic.
    """
    digests = docs.select("doc_id", F.xxhash64(_or_empty("text")).alias("digest"))
    labelled = labels.select("doc_id", "toxic").join(digests, "doc_id")
    deduplicated = labelled.groupBy("digest").agg(F.max("toxic").alias("toxic"))
    num_toxic, num_labelled = deduplicated.agg(
        F.count_if(F.col("toxic") == 1), F.count("toxic")
    ).first()
    prior = (
        (num_toxic + DEFAULT_PRIOR) / (num_labelled + 1)
        if num_toxic < num_labelled
        else None
    )
    return fit_toxicity(docs, labels.where("toxic = 1"), prior)


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    text_column: str = "text",
    score_column: str = "score",
) -> DataFrame:
    """Add a toxicity score from 0 to 1, computed solely from each row's full text.

    Null text is treated as empty. An existing `score_column` is replaced.
    """

    @F.arrow_udf("double")
    def score_texts(texts: pa.Array) -> pa.Array:
        batches = rebatch_by_size(
            [pa.record_batch({"text": texts})], "text", _BLOCK_BYTES
        )
        batch_scores = [
            _vectorise(batch["text"], model.features).scores(model.parameters)
            for batch in batches
        ]
        return pa.array(np.concatenate([[], *batch_scores]))

    return docs.withColumn(score_column, score_texts(text_column))


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that score below `threshold`, with their columns unchanged."""
    score_column = unused_column_name(docs)
    scored = score_toxicity(docs, model, text_column, score_column)
    return scored.where(F.col(score_column) < threshold).drop(score_column)


def _or_empty(text_column: str) -> Column:
    return F.coalesce(F.col(text_column), F.lit(""))


def _deduplicate_texts(
    materialize: Materializer, texts: DataFrame, digests: DataFrame
) -> DataFrame:
    """Return the distinct `text` values, comparing only texts that share a digest."""
    duplicate_digests = materialize(
        digests.groupBy("digest").count().where("count > 1").select("digest")
    )
    duplicate_digests = broadcast_if_small(duplicate_digests)
    join_condition = F.xxhash64("text") == F.col("digest")
    deduplicated = materialize(
        texts.join(duplicate_digests, join_condition, "left_semi")
        .select("text")
        .distinct()
    )
    return (
        texts.join(duplicate_digests, join_condition, "left_anti")
        .select("text")
        .union(deduplicated)
    )


def _hash_word_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return feature hashes per distinct word, and the word and text index of each occurrence."""
    encoded = texts.fill_null("").cast(pa.binary()).to_pylist()
    cleaned = [text.translate(_PUNCTUATION_TO_SPACE).lower() for text in encoded]
    vocabulary, codes, text_idx = split_words(pa.array(cleaned, pa.string()))
    words = pc.utf8_lower(pc.utf8_trim(vocabulary, _UNICODE_PUNCTUATION))
    hashes = [hash_strings(words)]
    for length in _PREFIX_LENGTHS:
        prefixes = pc.utf8_slice_codeunits(words, 0, length).dictionary_encode()
        prefix_hashes = hash_strings(prefixes.dictionary) + np.uint64(length)
        hashes.append(prefix_hashes[prefixes.indices.to_numpy()])
    return np.stack(hashes, axis=1).view(np.int64), codes, text_idx


def _vectorise(texts: pa.Array, features: np.ndarray) -> SparseExamples:
    """Compute the rate of each of the sorted `features` in each text, preserving text order."""
    return _compute_feature_rates(len(texts), *_hash_word_features(texts), features)


def _compute_feature_rates(
    num_texts: int,
    hashes: np.ndarray,
    codes: np.ndarray,
    text_idx: np.ndarray,
    features: np.ndarray,
) -> SparseExamples:
    feature_idx = find_sorted_indices(features, hashes)
    has_feature = (feature_idx >= 0).any(axis=1)[codes]
    feature_idx = feature_idx[codes[has_feature]]
    num_columns = max(len(features), 1)
    flat_idx = (
        text_idx[has_feature, None].astype(np.int64) * num_columns + feature_idx
    )[feature_idx >= 0]
    flat_idx, counts = np.unique(flat_idx, return_counts=True)
    rows, columns = np.divmod(flat_idx, num_columns)
    lengths = np.bincount(text_idx, minlength=num_texts)
    return SparseExamples(
        num_texts, rows, columns, counts / (1 + lengths[rows] / _LENGTH_NORM_WORDS)
    )


def _to_sparse_vectors(texts: DataFrame, features: np.ndarray) -> DataFrame:
    """Replace `text` with the `columns` and `values` of its sparse vector."""

    def vectorise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_size(batches, "text", _BLOCK_BYTES):
            examples = _vectorise(block["text"], features)
            lengths = np.bincount(examples.rows, minlength=len(block))
            block = block.append_column(
                "columns", to_list_array(examples.columns, lengths)
            )
            block = block.append_column(
                "values", to_list_array(examples.values, lengths)
            )
            yield block.drop_columns("text")

    passthrough_fields = [
        f"{name} {dtype}" for name, dtype in texts.drop("text").dtypes
    ]
    schema = ", ".join(
        [*passthrough_fields, "columns array<long>", "values array<double>"]
    )
    return texts.mapInArrow(vectorise, schema)


def _to_sparse_examples(vectors: pa.Table) -> SparseExamples:
    columns, lengths = flatten_list_array(vectors["columns"])
    return SparseExamples(
        len(vectors),
        lengths_to_parent_indices(lengths),
        columns,
        flatten_list_array(vectors["values"])[0],
    )


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the features and their document frequencies for each block of texts."""
    for block in rebatch_by_size(batches, "text", _BLOCK_BYTES):
        hashes, codes, text_idx = _hash_word_features(block["text"])
        features = np.unique(hashes)
        columns = _compute_feature_rates(
            len(block), hashes, codes, text_idx, features
        ).columns
        doc_frequencies = np.bincount(columns, minlength=len(features))
        yield pa.record_batch({"feature": features, "held": doc_frequencies})


def _find_enriched_features(
    materialize: Materializer,
    positives: DataFrame,
    corpus: DataFrame,
    confirmed_fraction: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sorted features enriched in `positives`, with observed and expected document counts.

    `positives` make up `confirmed_fraction` of the corpus, and at least two must contain a feature.
    """

    def count_frequencies(texts: DataFrame) -> DataFrame:
        return texts.mapInArrow(_count_document_frequencies, "feature long, held long")

    positive_counts = (
        count_frequencies(positives)
        .groupBy("feature")
        .agg(F.sum("held").alias("confirmed"))
    )
    joined = count_frequencies(corpus).join(
        broadcast_if_small(materialize(positive_counts.where("confirmed > 1"))),
        "feature",
    )
    counts = joined.groupBy("feature", "confirmed").agg(
        (F.sum("held") * confirmed_fraction).alias("expected")
    )
    enriched = counts.where("confirmed > expected").toArrow().sort_by("feature")
    return tuple(np.asarray(column) for column in enriched.columns)


def _select_features(
    observed: np.ndarray, expected: np.ndarray, prior: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and confidence scales of features with enough evidence of toxicity.

    Evidence is the log-likelihood ratio of observed to expected document counts in confirmed texts.
    """
    evidence = observed * np.log(observed / expected) - observed + expected
    # 0 for an uninformative feature, and 1 for a feature that occurs only in toxic texts.
    enrichment = (observed / expected - 1) * prior / (1 - prior)
    selected_idx = np.flatnonzero(
        (evidence >= _MIN_EVIDENCE) & (enrichment >= _MIN_ENRICHMENT)
    )
    return selected_idx, np.sqrt(
        evidence[selected_idx] / evidence[selected_idx].max(initial=1)
    )
