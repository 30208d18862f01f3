"""Training and decoding of a semi-Markov conditional random field (Sarawagi and Cohen, 2004).

A labelling splits a token sequence into segments. Its score is the sum of the segments' label
scores and the transition scores between adjacent labels. Label 0 marks single tokens outside any
entity. Both its score and its self-transition score are 0, so spans without candidate segments
add no decoding cost.
"""

from collections import defaultdict

import numpy as np

OUTSIDE_LABEL = 0


def viable_segment_mask(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return a mask of segments that may outscore the outside label in an optimal labelling.

    `scores` has one row per segment and one column per label, starting at label 1.
    """
    max_entry_gain = (transitions[:, 1:] - transitions[:, [OUTSIDE_LABEL]]).max(axis=0)
    max_exit_gain = (transitions[1:] - transitions[OUTSIDE_LABEL]).max(axis=1)
    return (scores + max_entry_gain + max_exit_gain > 0).any(axis=1)


def decode_segments(
    starts: np.ndarray, ends: np.ndarray, scores: np.ndarray, transitions: np.ndarray
) -> list[tuple[int, int, int]]:
    """Return `(start, end, label)` for each entity in the best labelling, by Viterbi decoding."""
    segments_by_end = defaultdict(list)
    for segment, end in enumerate(ends.tolist()):
        segments_by_end[end].append(segment)
    labels = np.arange(len(transitions))
    # Per boundary and label: the best score on entry, and a backpointer to the previous label.
    trellis = {0: (transitions[OUTSIDE_LABEL], np.zeros_like(labels))}
    best_starts, prev_boundary = {}, 0
    for boundary in sorted({*starts.tolist(), *segments_by_end} - {0}):
        best_scores, best_starts[boundary] = np.full(len(labels), -np.inf), np.full(
            len(labels), prev_boundary
        )
        best_scores[OUTSIDE_LABEL] = trellis[prev_boundary][0][OUTSIDE_LABEL]
        for segment in segments_by_end.get(boundary, ()):
            path_scores = np.append(
                -np.inf, trellis[starts[segment]][0][1:] + scores[segment]
            )
            best_starts[boundary][path_scores > best_scores] = starts[segment]
            best_scores = np.maximum(best_scores, path_scores)
        next_scores = best_scores[:, None] + transitions
        trellis[boundary], prev_boundary = (
            next_scores.max(axis=0),
            next_scores.argmax(axis=0),
        ), boundary

    entities = []
    end = prev_boundary
    label = OUTSIDE_LABEL
    while end > 0:
        label = int(trellis[end][1][label])
        start = int(best_starts[end][label])
        if label != OUTSIDE_LABEL:
            entities.append((start, end, label))
        end = start
    return entities[::-1]


def compute_marginals(
    lattice: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute labelled-segment marginals and expected transition counts by forward-backward.

    `lattice[sequence, start, length - 1, label]` is a segment's score, or negative infinity if the
    segment does not exist. Sequences begin and end outside any entity.
    """
    num_sequences, num_tokens, max_length, num_labels = lattice.shape
    logsumexp = np.logaddexp.reduce
    alpha_end = np.full(
        (num_sequences, num_tokens + max_length + 1, num_labels), -np.inf
    )
    alpha_start, beta_end, beta_start = (alpha_end.copy() for _ in range(3))

    alpha_end[:, 0, OUTSIDE_LABEL] = 0
    for start in range(num_tokens):
        alpha_start[:, start] = logsumexp(
            alpha_end[:, start, :, None] + transitions, axis=1
        )
        alpha_window = alpha_end[:, start + 1 : start + 1 + max_length]
        np.logaddexp(
            alpha_window,
            alpha_start[:, start, None] + lattice[:, start],
            out=alpha_window,
        )

    beta_end[:, num_tokens], beta_start[:, num_tokens, OUTSIDE_LABEL] = (
        transitions[:, OUTSIDE_LABEL],
        0,
    )
    segment_beta = np.empty_like(lattice)
    for start in reversed(range(num_tokens)):
        segment_beta[:, start] = (
            lattice[:, start] + beta_end[:, start + 1 : start + 1 + max_length]
        )
        beta_start[:, start] = logsumexp(segment_beta[:, start], axis=1)
        beta_end[:, start] = logsumexp(transitions + beta_start[:, start, None], axis=2)

    log_partition = beta_end[:, 0, OUTSIDE_LABEL].reshape(-1, 1, 1, 1)
    transition_scores = alpha_end[..., None] + transitions + beta_start[:, :, None]
    segment_scores = alpha_start[:, :num_tokens, None] + segment_beta
    return np.exp(segment_scores - log_partition), np.exp(
        transition_scores - log_partition
    ).sum(axis=(0, 1))
