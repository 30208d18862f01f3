"""Parse plain-text chat transcripts into turns with a hidden Markov model and render them as ChatML.

Speaker markers alone are unreliable: they may be personal names, be missing, or be quoted from
other chats. Each line is therefore modelled as a hidden state (its role and whether it starts a
turn) that emits a few categorical features. The Viterbi algorithm decodes the most likely state
sequence for the whole transcript.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Common names for each role in speaker markers.
ROLE_ALIASES = {
    "system": ("system", "context"),
    "user": ("user", "human", "customer", "question", "q", "instruction", "prompt"),
    "assistant": (
        "assistant",
        "ai",
        "bot",
        "agent",
        "answer",
        "a",
        "response",
        "model",
    ),
}
ROLES = tuple(ROLE_ALIASES)
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_NAME_PATTERN = r"([^\W\d][\w'-]{0,19}(?: [\w'-]{1,20})?)"
# One capture group per marker style: ### Name, **Name:**, [Name], <|Name|> or <Name>, and Name:
_MARKER_PATTERN = re.compile(
    rf"(?:#+ {_NAME_PATTERN}(?::|$)|\*\*{_NAME_PATTERN}:?\*\*:?|\[{_NAME_PATTERN}\]:?|<\|?{_NAME_PATTERN}\|?>|{_NAME_PATTERN}:)(?: |$)"
)
_ROLE_INDEX_BY_ALIAS = {
    name: role for role, names in enumerate(ROLE_ALIASES.values()) for name in names
}
# State 2r starts a turn for role r, and state 2r + 1 continues it.
_NUM_STATES = 2 * len(ROLES)
# Cardinality of each feature returned by `_extract_line_features`.
_FEATURE_SIZES = (1 + 8 * (len(ROLES) + 1), 6, 4)
_FEATURE_OFFSETS = np.cumsum((0, *_FEATURE_SIZES))
_SMOOTHING = 0.5
_SHORT_LINE_LENGTH = 80
_TURNS_ARROW_TYPE = pa.list_(pa.struct({"role": pa.string(), "text": pa.string()}))


@dataclass(frozen=True)
class TranscriptModel:
    """HMM log probabilities: initial (`first`), transition (`following`), emission (`emitted`)."""

    first: np.ndarray
    following: np.ndarray
    emitted: np.ndarray


def fit_transcripts(
    labelled_df: DataFrame, text_column: str = "text", openings_column: str = "openings"
) -> TranscriptModel:
    """Fit the model from transition and emission counts over all labelled transcripts.

    `openings_column` marks the start of each turn as an array of structs with a zero-based `line`
    and a `role`. Transcripts with null text or openings, an unknown role, or no turn starting on
    the first line are skipped. With no usable transcripts, the model equals its prior, which
    assumes that markers identify roles correctly.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(
            (_NUM_STATES + 1, _NUM_STATES + _FEATURE_OFFSETS[-1]), np.int64
        )
        for batch in batches:
            for text, openings in zip(*batch.to_pydict().values(), strict=True):
                roles = {opening["line"]: opening["role"] for opening in openings}
                if 0 in roles and set(roles.values()) <= set(ROLES):
                    features, _ = _extract_line_features(_split_lines(text.rstrip()))
                    states = _labels_to_states(len(features), roles)
                    np.add.at(counts, (np.append(_NUM_STATES, states[:-1]), states), 1)
                    np.add.at(counts, (states[:, None], _NUM_STATES + features), 1)
        yield pa.record_batch({"cell": np.arange(counts.size), "seen": counts.ravel()})

    training_df = labelled_df.select(text_column, openings_column).dropna()
    totals = (
        training_df.mapInArrow(count_partition, "cell long, seen long")
        .groupBy("cell")
        .sum("seen")
    )
    counts = _build_prior_counts()
    for cell, count in totals.collect():
        counts.flat[cell] += count
    transitions, *features = np.split(
        counts, _NUM_STATES + _FEATURE_OFFSETS[:-1], axis=1
    )
    transitions = _to_log_probabilities(transitions)
    emissions = np.hstack([_to_log_probabilities(x) for x in features])
    return TranscriptModel(
        transitions[_NUM_STATES], transitions[:_NUM_STATES], emissions[:_NUM_STATES]
    )


def parse_transcripts(
    transcripts: DataFrame,
    model: TranscriptModel,
    text_column: str = "text",
    turns_column: str = "turns",
) -> DataFrame:
    """Add or replace `turns_column` with the parsed turns, an array of (`role`, `text`) structs.

    Each turn is stripped of its marker and surrounding whitespace, and line endings are normalised
    to LF. A null or blank transcript has no turns. Ties go to the role listed first in `ROLES`.
    Each row is parsed independently and in full, regardless of length.
    """

    @F.arrow_udf("array<struct<role string, text string>>")
    def parse_turns_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_parse_turns(text.as_py() or "", model) for text in texts],
            _TURNS_ARROW_TYPE,
        )

    return transcripts.withColumn(turns_column, parse_turns_udf(text_column))


def render_turns(turns: Column | str) -> Column:
    """Render turns as ChatML, escaping control tokens in the text to prevent turn injection."""

    def render_turn(turn: Column) -> Column:
        text = F.regexp_replace(turn["text"], r"<\|(im_start|im_end)\|>", "< |$1| >")
        return F.concat_ws(
            "", F.lit(TURN_START), turn["role"], F.lit("\n"), text, F.lit(TURN_END)
        )

    return F.array_join(F.transform(turns, render_turn), "\n")


def viterbi(
    initial: np.ndarray, transitions: np.ndarray, emissions: np.ndarray
) -> list[int]:
    """Decode the most likely states from log probabilities. `emissions` has one row per step."""
    scores, backpointers = initial + emissions[0], []
    for emission in emissions[1:]:
        candidate_scores = scores[:, None] + transitions
        backpointers.append(candidate_scores.argmax(axis=0))
        scores = candidate_scores.max(axis=0) + emission
    path = [int(scores.argmax())]
    for previous_states in reversed(backpointers):
        path.append(int(previous_states[path[-1]]))
    return path[::-1]


def _split_lines(text: str) -> list[str]:
    return text.replace("\r\n", "\n").split("\n")


def _encode_marker_feature(
    role_index: int, is_primary_style: bool, in_code: bool, is_repeated: bool
) -> int:
    """Encode a marker's attributes as one categorical value, since they are strongly correlated."""
    return 1 + 8 * role_index + 4 * is_primary_style + 2 * in_code + is_repeated


def _extract_line_features(
    lines: list[str],
) -> tuple[np.ndarray, list[re.Match | None]]:
    """Return each line's indices into the combined feature space and its marker match, if any."""
    markers = [_MARKER_PATTERN.match(line) for line in lines]
    matches = [marker for marker in markers if marker]
    marker_counts = Counter(marker[0] for marker in matches)
    is_blank = [not line.strip() for line in lines]
    follows_blank = [is_blank[i - 1] for i in range(1, len(lines)) if markers[i]]
    has_blank_separators = any(follows_blank) or not follows_blank

    features, in_code = [], False
    for i, (line, marker) in enumerate(zip(lines, markers, strict=True)):
        marker_feature = 0
        if marker:
            role_index = _ROLE_INDEX_BY_ALIAS.get(
                marker[marker.lastindex].lower(), len(ROLES)
            )
            is_primary_style = marker.lastindex == matches[0].lastindex
            is_repeated = marker_counts[marker[0]] > 1
            marker_feature = _encode_marker_feature(
                role_index, is_primary_style, in_code, is_repeated
            )
        spacing_feature = (1 + is_blank[i - 1] if i else 0) + 3 * has_blank_separators
        shape_feature = (
            0
            if is_blank[i]
            else 1 if line.endswith("?") else 2 + (len(line) > _SHORT_LINE_LENGTH)
        )
        features.append((marker_feature, spacing_feature, shape_feature))
        in_code ^= line.startswith("```", marker.end() if marker else 0)
    return np.array(features) + _FEATURE_OFFSETS[:-1], markers


def _labels_to_states(num_lines: int, roles: dict[int, str]) -> np.ndarray:
    states = []
    for line in range(num_lines):
        states.append(2 * ROLES.index(roles[line]) if line in roles else states[-1] | 1)
    return np.array(states)


def _build_prior_counts() -> np.ndarray:
    """Build the matrix of prior pseudocounts.

    Rows are the states, then the start state. Columns are the next states, then the feature values.
    """
    counts = np.full((_NUM_STATES + 1, _NUM_STATES + _FEATURE_OFFSETS[-1]), _SMOOTHING)
    counts[:, 1:_NUM_STATES:2] = 0
    for role in range(len(ROLES)):
        begin_state, inside_state = 2 * role, 2 * role + 1
        counts[[begin_state, inside_state], inside_state] = len(ROLES) * _SMOOTHING
        for is_repeated in (False, True):
            counts[
                begin_state,
                _NUM_STATES + _encode_marker_feature(role, True, False, is_repeated),
            ] = _FEATURE_SIZES[0]
        counts[inside_state, _NUM_STATES] = 2 * _FEATURE_SIZES[0]
    return counts


def _to_log_probabilities(counts: np.ndarray) -> np.ndarray:
    with np.errstate(divide="ignore"):
        return np.log(counts / counts.sum(axis=1, keepdims=True))


def _parse_turns(text: str, model: TranscriptModel) -> list[tuple[str, str]]:
    if not text.strip():
        return []
    lines = _split_lines(text.strip())
    features, markers = _extract_line_features(lines)
    states = viterbi(
        model.first, model.following, model.emitted.T[features].sum(axis=1)
    )
    turns = []
    for line, marker, state in zip(lines, markers, states, strict=True):
        role, is_continuation = divmod(state, 2)
        if is_continuation:
            turns[-1][1].append(line)
        else:
            turns.append((ROLES[role], [line[marker.end() :] if marker else line]))
    return [(role, "\n".join(body).strip()) for role, body in turns]
