"""PII detection tests. All names, numbers, addresses and credentials are synthetic."""

import re
from itertools import pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakemart.llm.pii import find_pii, fit_pii, redact_spans
from lakemart.llm.pii_examples import generate_synthetic_examples
from lakemart.llm.semi_crf import (
    decode_segments,
    compute_marginals,
    viable_segment_mask,
)
from tests.llm.corpus import (
    index_by_id,
    documents,
    sorted_rows,
    with_conflicting_columns,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def find_reference_spans(text):
    spans = []
    for kind, pattern in REFERENCE_PATTERNS.items():
        for match in re.finditer(pattern, text or ""):
            digits = [int(digit) for digit in re.findall("[0-9]", match[0])]
            luhn_sum = sum(
                sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))
            )
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (kind == "card" and 14 <= len(digits) <= 19 and luhn_sum % 10 == 0)
                or (kind == "phone" and 10 <= len(digits) <= 15)
            ):
                spans.append((kind, *match.span()))
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark):
    return fit_pii(generate_synthetic_examples(spark))


def test_base_spans_match_reference_patterns(spark, model):
    rng = Random(1)
    fragments = [
        "a",
        "@",
        ".",
        "-",
        " ",
        "+",
        "\n",
        "😀",
        "1",
        "255",
        "256.",
        "b@c.de",
        "1.2.3.4",
    ]
    fragments += ["4111111111111111", "4111 1111-1111 1111", "+1 (555) 010-0000", "٣"]
    texts = [None, "", *("".join(rng.choices(fragments, k=9)) for _ in range(1_500))]
    spans_by_id = index_by_id(
        find_pii(documents(spark, texts), model).select("doc_id", "pii")
    )
    base_spans = {
        doc_id: [tuple(span[:3]) for span in spans if span.base]
        for doc_id, spans in spans_by_id.items()
    }
    assert base_spans == {
        doc_id: find_reference_spans(text) for doc_id, text in enumerate(texts)
    }


def test_exact_span_precision_and_recall_on_held_out_examples(spark, model):
    holdout_df = generate_synthetic_examples(spark, 7_000).join(
        generate_synthetic_examples(spark), "text", "left_anti"
    )
    rows = find_pii(holdout_df, model).collect()
    expected, predicted = (
        {(r.text, *s[:3]) for r in rows for s in r[name]} for name in ("spans", "pii")
    )
    assert len(expected & predicted) > 0.95 * len(expected)
    assert len(expected & predicted) > 0.95 * len(predicted)


def test_model_detects_pii_missed_by_patterns_without_false_positives(spark, model):
    cases = {
        "😀\nAsk Dr. Ada Quill or call (555) 010-4477.": "😀\nAsk Dr. [NAME] or call [PHONE].",
        "write to kim [at] example [dot] org today": "write to [EMAIL] today",
        'set token = "9f86d081884c7d659a2feaa0c55ad015" first': 'set token = "[SECRET]" first',
        "we met at 12 Linden Street in May": "we met at [ADDRESS] in May",
        "from 10.0.0.1 as 1.2.3.4@example.com": "from [IP] as [EMAIL]",
    }
    clean_texts = [
        "Version 2.0 of 2024-01-15 sold 1,200.50 units",
        "code 4111111111111112",
        "",
        None,
    ]
    cases |= {text: text for text in clean_texts}
    result_df = find_pii(documents(spark, list(cases)), model)
    assert index_by_id(result_df.select("text", redact_spans("text", "pii"))) == cases


def test_detects_alphabetic_credentials_after_keyword(spark, model):
    # These credentials are synthetic test data.
    cases = {
        "password: correcthorse": "password: [SECRET]",
        "first\nmy Passphrase: batterystaple, thanks": "first\nmy Passphrase: [SECRET], thanks",
        'set api_key = "QwErTyUiOpAsDfGh" first': 'set api_key = "[SECRET]" first',
        "DB_PASSWORD=opensesame": "DB_PASSWORD=[SECRET]",
    }
    clean_texts = [
        "the key to the door",
        "I forgot my password again",
        "a secret, she said",
    ]
    cases |= {text: text for text in clean_texts}
    result_df = find_pii(documents(spark, list(cases)), model)
    assert index_by_id(result_df.select("text", redact_spans("text", "pii"))) == cases


def test_handles_long_texts_edge_cases_and_empty_input(spark, model):
    long_text = "a" * 500_000 + " " + "7" * 500_000 + " 1" * 20_000 + " x@y.zz"
    rows = [(None, long_text), (1, "x@y.zz"), (1, "x@y.zz")]
    docs_df = with_conflicting_columns(documents(spark, rows)).withColumn(
        "pii", F.lit(1)
    )
    result_df = find_pii(docs_df, model).select(
        "doc_id", F.element_at("pii", -1)["end"]
    )
    assert sorted_rows(result_df) == [(1, 6), (1, 6), (None, len(long_text))]
    assert find_pii(documents(spark, []), model).collect() == []


def test_untrained_model_returns_only_pattern_matches(spark):
    untrained_model = fit_pii(generate_synthetic_examples(spark, 0))
    spans = (
        find_pii(documents(spark, ["Dr. Quill, 555-010-4477, x@y.zz"]), untrained_model)
        .first()
        .pii
    )
    assert [span.kind for span in spans] == ["email"]


def enumerate_labellings(lattice, start=0):
    if start == len(lattice):
        yield []
        return
    for length, label in zip(*np.nonzero(np.isfinite(lattice[start]))):
        for suffix in enumerate_labellings(lattice, start + length + 1):
            yield [(start, length, label), *suffix]


@pytest.mark.parametrize("seed", range(15))
def test_decoding_and_marginals_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    transitions = rng.normal(size=(3, 3))
    transitions[0, 0] = 0
    spans = [
        (a, b)
        for a in range(6)
        for b in range(a + 1, min(a + 4, 7))
        if rng.random() < 0.6
    ]
    starts, ends = np.array(spans).T
    scores = rng.normal(-1, 2, size=(len(spans), 2))
    lattice = np.full((6, 3, 3), -np.inf)
    lattice[:, 0, 0], lattice[starts, ends - starts - 1, 1:] = 0, scores

    weighted_labellings = []
    segment_weights = np.zeros_like(lattice)
    transition_weights = np.zeros((3, 3))
    for labelling in enumerate_labellings(lattice):
        label_pairs = list(pairwise([0, *(label for *_, label in labelling), 0]))
        score = sum(lattice[segment] for segment in labelling) + sum(
            transitions[pair] for pair in label_pairs
        )
        weight = np.exp(score)
        weighted_labellings.append((weight, labelling))
        np.add.at(segment_weights, tuple(np.array(labelling).T), weight)
        np.add.at(transition_weights, tuple(np.array(label_pairs).T), weight)

    is_viable = viable_segment_mask(scores, transitions)
    best_segments = [
        (start, start + length + 1, label)
        for start, length, label in max(weighted_labellings)[1]
        if label
    ]
    assert (
        decode_segments(
            starts[is_viable], ends[is_viable], scores[is_viable], transitions
        )
        == best_segments
    )
    total_weight = sum(weight for weight, _ in weighted_labellings)
    segment_marginals, transition_counts = compute_marginals(lattice[None], transitions)
    np.testing.assert_allclose(
        segment_marginals[0], segment_weights / total_weight, atol=1e-12
    )
    np.testing.assert_allclose(
        transition_counts, transition_weights / total_weight, atol=1e-12
    )
