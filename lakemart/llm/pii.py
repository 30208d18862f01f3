"""PII detection and redaction using regexes and a semi-Markov conditional random field (CRF).

Four regexes with validation produce the base spans, which are always kept. The model scores whole
candidate spans by shape, checksums and context, and predicts boundaries and entity types jointly.
It adds what the regexes miss: national phone numbers, spelt-out addresses, names, credentials, etc.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.llm.batches import (
    rebatch_by_size,
    lengths_to_offsets,
    lengths_to_parent_indices,
)
from lakemart.llm.pii_features import (
    NUM_BUCKETS,
    MAX_SPAN_TOKENS,
    ANCHOR_PREFILTER_PATTERN,
    TokenSequence,
    luhn_sum,
    over_255,
)
from lakemart.llm.semi_crf import (
    OUTSIDE_LABEL,
    decode_segments,
    compute_marginals,
    viable_segment_mask,
)
from lakemart.runtime import checkpoint

# The lookbehinds don't change what matches. They stop the regex engine from retrying a long run of
# letters or digits at every character.
BASE_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
ENTITY_TYPES = (*BASE_PATTERNS, "national_id", "address", "name", "secret")
MAX_EXAMPLES = 50_000

SPANS_DDL = "array<struct<kind string, start int, end int, base boolean>>"
SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "base": pa.bool_(),
        }
    )
)

_SHARD_EXAMPLES = 1_500
_BATCH_EXAMPLES = 16
_EPOCHS = 3
_LEARNING_RATE = 0.5
_BLOCK_BYTES = 256 << 10
_TOKENS_PER_STEP = 4_000
_NUM_LABELS = len(ENTITY_TYPES) + 1


@dataclass(frozen=True)
class PiiModel:
    """CRF parameters: a weight per feature bucket and entity type, and label transition weights."""

    weights: np.ndarray
    transitions: np.ndarray


def fit_pii(examples: DataFrame, max_examples: int = MAX_EXAMPLES) -> PiiModel:
    """Train a model on sentence-length rows of `text` and `spans` (`kind`, `start`, `end`).

    Samples at most `max_examples` rows by text hash. Shards are trained in parallel to maximise the
    conditional likelihood, and their parameters are averaged. Labelled spans that aren't candidate
    spans are ignored. A model trained on no examples adds nothing to the base spans.
    """
    hashed = (
        examples.select("text", "spans")
        .dropna()
        .withColumn("order", F.xxhash64("text"))
    )
    sample = checkpoint(hashed.orderBy("order").limit(max_examples))
    num_shards = max(math.ceil(sample.count() / _SHARD_EXAMPLES), 1)
    sharded = sample.withColumn("shard", F.pmod("order", F.lit(num_shards)))
    by_shard = sharded.repartitionByRange(num_shards, "shard").groupBy("shard")
    shard_parameters = by_shard.applyInArrow(_train_shard, "slot long, value double")
    sums = shard_parameters.groupBy("slot").agg(F.sum("value").alias("value")).toArrow()

    mean_parameters = np.zeros(
        NUM_BUCKETS * len(ENTITY_TYPES) + _NUM_LABELS**2, np.float32
    )
    mean_parameters[np.asarray(sums["slot"])] = np.asarray(sums["value"]) / num_shards
    weights, transitions = np.split(mean_parameters, [NUM_BUCKETS * len(ENTITY_TYPES)])
    return PiiModel(
        weights.reshape(NUM_BUCKETS, -1), transitions.reshape(_NUM_LABELS, -1)
    )


def find_pii(
    docs: DataFrame,
    model: PiiModel,
    text_column: str = "text",
    spans_column: str = "pii",
) -> DataFrame:
    """Add a column of PII spans, each with `kind`, `start`, `end` and a `base` (regex match) flag.

    Offsets are zero-based code point positions, and `end` is exclusive. Spans are sorted by start,
    then in `ENTITY_TYPES` order. Base spans of different types may overlap; model spans never
    overlap another span. Null or empty text has no spans. Text is never truncated, rows are
    processed independently, and any existing column named `spans_column` is overwritten.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    @F.arrow_udf(SPANS_DDL)
    def detect_spans(texts: pa.Array) -> pa.Array:
        return _find_spans(texts, PiiModel(**broadcast_model.value))

    return docs.withColumn(spans_column, detect_spans(text_column))


def redact_spans(text: Column | str, spans: Column | str) -> Column:
    """Replace each `find_pii` span with its entity type, e.g. `[EMAIL]`. Null text stays null."""

    def redact(text: str | None, spans: list[dict]) -> str | None:
        parts, position = [], 0
        for span in spans:
            if span["start"] >= position:
                parts += [text[position : span["start"]], f"[{span['kind'].upper()}]"]
            position = max(position, span["end"])
        return text and "".join(parts) + text[position:]

    @F.arrow_udf("string")
    def redact_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(map(redact, texts.to_pylist(), spans.to_pylist()), pa.string())

    return redact_batch(text, spans)


def _find_spans(texts: pa.Array, model: PiiModel) -> pa.Array:
    """Find each text's spans. Spans never cross lines, so lines with no possible anchor are skipped."""
    split_texts = pc.split_pattern(texts.fill_null(""), "\n")
    lines = split_texts.flatten()
    line_counts = split_texts.value_lengths().to_numpy()
    doc_indices = lengths_to_parent_indices(line_counts)
    starts = lengths_to_offsets(pc.utf8_length(lines).to_numpy() + 1)
    offsets = starts[:-1] - starts[lengths_to_offsets(line_counts)[doc_indices]]
    line_batch = pa.record_batch(
        {"line": lines, "owner": doc_indices, "offset": offsets}
    )

    spans_by_doc = [[] for _ in range(len(texts))]
    candidate_lines = line_batch.filter(
        pc.match_substring_regex(lines, ANCHOR_PREFILTER_PATTERN)
    )
    for block in rebatch_by_size([candidate_lines], "line", _BLOCK_BYTES):
        lines, doc_indices, offsets = block.to_pydict().values()
        for line_index, start, label, end, is_base in sorted(
            _find_line_spans(lines, model)
        ):
            offset = offsets[line_index]
            spans_by_doc[doc_indices[line_index]].append(
                (ENTITY_TYPES[label], start + offset, end + offset, is_base)
            )
    return pa.array(spans_by_doc, SPANS_ARROW_TYPE)


def _find_line_spans(
    lines: list[str], model: PiiModel
) -> Iterator[tuple[int, int, int, int, bool]]:
    """Yield (line index, start, entity type index, end, is base span) for every span."""
    base_masks = [bytearray(len(line)) for line in lines]
    for label, (entity_type, pattern) in enumerate(BASE_PATTERNS.items()):
        find_matches = regex.compile(pattern).finditer
        for line_index, line in enumerate(lines):
            for match in find_matches(line):
                if _is_valid_match(entity_type, match[0]):
                    base_masks[line_index][match.start() : match.end()] = b"\1" * len(
                        match[0]
                    )
                    yield line_index, match.start(), label, match.end(), True

    tokens = TokenSequence(lines)
    for token_start, token_end, label in _decode(tokens, model):
        line_index = tokens.line[token_start]
        start = tokens.start[token_start]
        end = tokens.end[token_end - 1]
        if not any(base_masks[line_index][start:end]):
            yield line_index, start, label - 1, end, False


def _is_valid_match(entity_type: str, matched_text: str) -> bool:
    digits = regex.sub("[^0-9]", "", matched_text)
    match entity_type:
        case "ip":
            return not any(map(over_255, matched_text.split(".")))
        case "card":
            return 14 <= len(digits) <= 19 and luhn_sum(digits) % 10 == 0
        case "phone":
            return 10 <= len(digits) <= 15
    return True


def _decode(tokens: TokenSequence, model: PiiModel) -> list[tuple[int, int, int]]:
    viable_segments = []
    for offset in range(0, len(tokens), _TOKENS_PER_STEP):
        starts, ends = tokens.candidates(offset, offset + _TOKENS_PER_STEP)
        scores = model.weights[tokens.features(starts, ends).T].sum(axis=0)
        is_viable = viable_segment_mask(scores, model.transitions)
        viable_segments.append((starts[is_viable], ends[is_viable], scores[is_viable]))
    return decode_segments(
        *map(np.concatenate, zip(*viable_segments, strict=True)), model.transitions
    )


class _TrainingBatch:
    """A mini-batch of examples with candidate span features and ground-truth labels."""

    def __init__(self, examples: pa.Table):
        tokens = TokenSequence(examples["text"].to_pylist())
        starts, ends = tokens.candidates(0, len(tokens))
        self.buckets, bucket_indices = np.unique(
            tokens.features(starts, ends), return_inverse=True
        )
        self._slots = bucket_indices.T

        line_indices = tokens.line[starts]
        token_indices = np.flatnonzero(tokens.line >= 0)
        lengths = np.bincount(tokens.line[token_indices], minlength=len(examples))
        self._shape = (len(examples), lengths.max(), MAX_SPAN_TOKENS, _NUM_LABELS)
        self._cells = (
            line_indices,
            starts - token_indices[lengths_to_offsets(lengths)[line_indices]],
            ends - starts - 1,
        )

        label_by_span = {
            (line_index, span["start"], span["end"]): ENTITY_TYPES.index(span["kind"])
            + 1
            for line_index, spans in enumerate(examples["spans"].to_pylist())
            for span in spans
        }
        span_keys = zip(
            line_indices, tokens.start[starts], tokens.end[ends - 1], strict=True
        )
        labels = np.array(
            [label_by_span.get(key, OUTSIDE_LABEL) for key in span_keys], int
        )
        self._true_segments = np.eye(_NUM_LABELS)[labels, 1:]
        from_labels, to_labels = np.zeros((2, len(tokens)), int)
        is_entity = labels != OUTSIDE_LABEL
        from_labels[ends[is_entity]] = to_labels[starts[is_entity]] = labels[is_entity]
        self._true_steps = np.zeros((_NUM_LABELS, _NUM_LABELS))
        np.add.at(self._true_steps, (from_labels, to_labels), 1)

    def gradients(self, model: PiiModel) -> tuple[np.ndarray, np.ndarray]:
        """Return negative log-likelihood gradients for the `buckets` weights and the transitions."""
        lattice = np.full(self._shape, -np.inf)
        lattice[:, :, 0, OUTSIDE_LABEL] = 0
        scores = model.weights[self.buckets][self._slots].sum(axis=0)
        lattice[(*self._cells, slice(1, None))] = scores
        segment_marginals, expected_transitions = compute_marginals(
            lattice, model.transitions
        )
        errors = segment_marginals[self._cells][:, 1:] - self._true_segments
        weight_grads = [
            np.bincount(
                self._slots.ravel(), np.tile(error, len(self._slots)), len(self.buckets)
            )
            for error in errors.T
        ]
        transition_grads = expected_transitions - self._true_steps
        transition_grads[OUTSIDE_LABEL, OUTSIDE_LABEL] = 0
        return np.stack(weight_grads, axis=1), transition_grads


def _train_shard(examples: pa.Table) -> pa.Table:
    """Train on one shard with AdaGrad and return the non-zero parameters."""
    examples = examples.sort_by("order")
    batch_offsets = range(0, len(examples), _BATCH_EXAMPLES)
    batches = [
        _TrainingBatch(examples.slice(offset, _BATCH_EXAMPLES))
        for offset in batch_offsets
    ]
    model = PiiModel(
        np.zeros((NUM_BUCKETS, len(ENTITY_TYPES))), np.zeros((_NUM_LABELS, _NUM_LABELS))
    )
    weight_accumulator = np.ones_like(model.weights)
    transition_accumulator = np.ones((_NUM_LABELS, _NUM_LABELS))
    for batch in batches * _EPOCHS:
        weight_grads, transition_grads = batch.gradients(model)
        for parameters, accumulator, rows, gradient in (
            (model.weights, weight_accumulator, batch.buckets, weight_grads),
            (model.transitions, transition_accumulator, slice(None), transition_grads),
        ):
            accumulator[rows] += gradient**2
            parameters[rows] -= _LEARNING_RATE * gradient / np.sqrt(accumulator[rows])
    flat_parameters = np.append(model.weights, model.transitions)
    return pa.table(
        {
            "slot": np.flatnonzero(flat_parameters),
            "value": flat_parameters[flat_parameters != 0],
        }
    )
