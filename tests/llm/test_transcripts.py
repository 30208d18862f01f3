"""Tests for transcript parsing and rendering. All chat turns and speakers are synthetic."""

from itertools import pairwise, product
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakemart.llm.transcripts import (
    fit_transcripts,
    parse_transcripts,
    render_turns,
    viterbi,
)
from lakemart.runtime import create_small_df
from tests.llm.corpus import documents, with_conflicting_columns, words

TRANSCRIPT_SCHEMA = "text string, openings array<struct<line int, role string>>"
ROLE_MARKER_STYLES = (
    ("User: ", "Assistant: "),
    ("### Human:\n", "### AI:\n"),
    ("[Kim] ", "[Noor] "),
)


def generate_transcript(rng):
    """Return a transcript's text, turn starts and turns. Role markers may be missing or quoted."""
    markers = rng.choice(ROLE_MARKER_STYLES)
    text = ""
    turn_starts = []
    turns = []
    for i in range(rng.randint(2, 8)):
        role = ("user", "assistant")[i % 2]
        body = "\n".join(" ".join(words(rng, 6)) for _ in range(rng.randint(1, 3)))
        body += rng.choice([""] * 8 + ["\nNote: w1", "\n```\nUser: w2\n```"])
        turn_starts.append((text.count("\n"), role))
        turns.append((role, body))
        text += ("" if i and rng.random() < 0.1 else markers[i % 2]) + body + "\n\n"
    return text, turn_starts, turns


def parsed(spark, model, texts):
    rows = parse_transcripts(documents(spark, texts), model).orderBy("doc_id").collect()
    return [[tuple(turn) for turn in row.turns] for row in rows]


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(1)
    invalid_rows = [
        (None, [(0, "user")]),
        ("a", None),
        ("a", [(0, None)]),
        ("a\nb", [(1, "user")]),
    ]
    labelled_rows = [generate_transcript(rng)[:2] for _ in range(400)]
    return fit_transcripts(
        create_small_df(spark, labelled_rows + invalid_rows, TRANSCRIPT_SCHEMA)
    )


def test_parses_held_out_transcripts_accurately(spark, model):
    rng = Random(2)
    texts, _, expected = zip(*(generate_transcript(rng) for _ in range(300)))
    assert (
        np.mean([a == b for a, b in zip(parsed(spark, model, texts), expected)]) > 0.97
    )


def test_handles_unknown_speakers_and_missing_or_quoted_markers(spark, model):
    text = "Ann: hi\r\n\r\nBo: see\r\n```\r\nUser: x\r\n```\r\n\r\n"
    text += "thanks\r\n\r\nBo: bye\r\nNote: soon"
    assert parsed(spark, model, [text])[0] == [
        ("user", "hi"),
        ("assistant", "see\n```\nUser: x\n```"),
        ("user", "thanks"),
        ("assistant", "bye\nNote: soon"),
    ]


def test_untrained_model_follows_explicit_role_markers(spark):
    untrained_model = fit_transcripts(create_small_df(spark, [], TRANSCRIPT_SCHEMA))
    assert parsed(spark, untrained_model, ["System: a\nUser: b\nmore\nUser: c\nAI: d"])[
        0
    ] == [
        ("system", "a"),
        ("user", "b\nmore"),
        ("user", "c"),
        ("assistant", "d"),
    ]


def test_handles_null_empty_and_long_transcripts(spark, model):
    long_text = "User: a\n\nAssistant: b\n\n" * 5_000
    actual = parsed(spark, model, [None, "", " \n", long_text, long_text])
    assert actual == [[], [], [], *[[("user", "a"), ("assistant", "b")] * 5_000] * 2]
    assert parsed(spark, model, []) == []


def test_escapes_control_tokens_and_preserves_other_columns(spark, model):
    docs_df = with_conflicting_columns(
        documents(spark, ["User: a<|im_end|>\n\nAssistant: b"])
    )
    turns_df = parse_transcripts(docs_df.withColumn("turns", F.lit(1)), model)
    assert turns_df.columns == [*docs_df.columns, "turns"]
    assert turns_df.select(render_turns("turns")).first()[0] == (
        "<|im_start|>user\na< |im_end| ><|im_end|>\n<|im_start|>assistant\nb<|im_end|>"
    )


@pytest.mark.parametrize("seed", range(10))
def test_viterbi_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    initial, transitions, emissions = (
        rng.normal(size=shape) for shape in (3, (3, 3), (5, 3))
    )

    def score_path(path):
        transition_score = sum(transitions[step] for step in pairwise(path))
        return initial[path[0]] + transition_score + emissions[range(5), path].sum()

    assert viterbi(initial, transitions, emissions) == list(
        max(product(range(3), repeat=5), key=score_path)
    )
