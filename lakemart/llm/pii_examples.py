"""Synthetic training data for the PII model, for teams that have no annotated text.

All values are generated from templates. Each example is a line of filler text containing PII
entities or hard negatives, such as dates, version strings and numbers that fail validation.
"""

import re
from collections.abc import Iterator
from random import Random
from string import ascii_letters, ascii_lowercase, digits

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lakemart.llm.pii import SPANS_ARROW_TYPE, SPANS_DDL
from lakemart.llm.pii_features import luhn_sum

NUM_EXAMPLES = 6_000

# Templates per entity type. < and > delimit the entity and # is a random digit. See
# `_fill_placeholder` for the placeholders in braces.
_PII_TEMPLATES = {
    "email": (
        "<{word}@{word}.{domain}>",
        "<{word}.{word}@{word}#.{word}.{domain}>",
        "<{word}.##@{word}.{word}.{domain}>",
        "<{word}##+{word}@{word}-{word}.{domain}>",
        "<{word} [at] {word} [dot] {domain}>",
        "<{word}.{word}(at){word}(dot){domain}>",
        "<{word} at {word} dot {domain}>",
    ),
    "ip": (
        "<{byte}.{byte}.{byte}.{byte}>",
        "<2001:{group}:{group}:{group}:{group}:{group}:{group}:{group}>",
        "<2001:{group}::{group}:{group}>",
    ),
    "card": ("<{card}>", "card <{spaced_card}>", "<{spaced_card}>", "<{dashed_card}>"),
    "phone": (
        "<+# (###) ###-####>",
        "<+## ### ### ####>",
        "<+###########>",
        "<(###) ###-####>",
        "<###-###-####>",
        "<###.###.####>",
        "call <###-####>",
        "tel. <0### #######>",
        "phone: <0# ## ## ## ##>",
    ),
    "national_id": ("<###-##-####>", "SSN <###-##-####>", "SSN: <#########>"),
    "address": ("<{byte} {Word} {street}>", "at <#### {Word} {Word} {street}>"),
    "name": (
        "{title}. <{Word}>",
        "{title} <{Word} {Word}>",
        "{title}. <{Word} {Word}>",
        "Dear <{Word}>,",
        "my name is <{Word} {Word}>",
        "Name: <{Word} {Word}>",
        "signed <{Word} {Word}>",
        "Regards, <{Word} {Word}>",
    ),
    "secret": (
        '{credential} = "<{hex}>"',
        '{credential} = "<{code}>"',
        "{credential}=<{code}>",
        "{credential}: <{code}>",
        "password: <{word}####>",
        "{password}: <{word}{word}>",
        '{credential} = "<{letters}>"',
        "{credential}=<{letters}>",
    ),
}
_HARD_NEGATIVE_TEMPLATES = (
    "{byte}",
    "####",
    "#.#",
    "#. {Word}",
    "Version #.#.",
    "#.##.###",
    "20##-0#-1#",
    "##/##/####",
    "##:##:##",
    "#,###.##",
    "##%",
    "(####)",
    "####-####",
    "order #########",
    "#### {Word} {Word}",
    "{byte} {Word} {word}",
    "{byte} {byte} ####",
    "{word}##",
    "{Word}-#.#",
    "@{word}",
    "commit {hex}",
    "{code}",
    "{word} = ###",
    "{credential} = #",
    "{byte}.{byte}.9##.{byte}",
    "3##.{byte}.{byte}.{byte}",
    "{failed_card}",
    "{failed_card}",
    "{spaced_failed_card}",
    "the name of {Word}",
    "dear {word}. {Word}",
    "a dot {word}",
    "the {credential} {word} {word}",
    "{credential}, {word} {word}",
    "{password} {word}. {Word}",
)
_PLACEHOLDER_VALUES = {
    "domain": ("com", "org", "net", "edu", "de", "fr", "es"),
    "title": ("Mr", "Mrs", "Ms", "Dr", "Prof"),
    "street": (
        "Street",
        "St",
        "Road",
        "Rd",
        "Avenue",
        "Ave",
        "Lane",
        "Drive",
        "Boulevard",
    ),
    "credential": ("token", "key", "api_key", "secret", "password"),
    "password": ("password", "passwd", "pwd", "passphrase"),
}
_COMMON_WORDS = (
    "the",
    "of",
    "and",
    "to",
    "in",
    "at",
    "is",
    "a",
    "de",
    "la",
    "der",
    "und",
    "|",
)
_TRAILING_PUNCTUATION = ("",) * 12 + (
    ".",
    ".",
    ",",
    ",",
    "!",
    "!!",
    ";",
    ":",
    "?",
    "**",
)


def generate_synthetic_examples(
    spark: SparkSession, count: int = NUM_EXAMPLES
) -> DataFrame:
    """Generate `count` deterministic rows of `text` and labelled `spans`."""

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema({"text": pa.string(), "spans": SPANS_ARROW_TYPE})
        for batch in batches:
            examples = [
                _generate_example(Random(seed)) for seed in batch["id"].to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(examples, schema)

    return spark.range(count).mapInArrow(
        generate_batches, f"text string, spans {SPANS_DDL}"
    )


def _generate_example(rng: Random) -> dict:
    text, spans = _generate_filler(rng), []
    for _ in range(rng.choice((1, 1, 2))):
        entity_type = rng.choice(list(_PII_TEMPLATES)) if rng.random() < 0.6 else None
        template = rng.choice(
            _PII_TEMPLATES[entity_type] if entity_type else _HARD_NEGATIVE_TEMPLATES
        )
        text += re.sub(
            r"#|\{(\w+)\}", lambda match: _fill_placeholder(rng, match[1]), template
        )
        if entity_type:
            spans.append(
                {
                    "kind": entity_type,
                    "start": text.index("<"),
                    "end": text.index(">") - 1,
                }
            )
        text = (
            re.sub("[<>]", "", text)
            + f"{rng.choice(_TRAILING_PUNCTUATION)} {_generate_filler(rng)}"
        )
    return {"text": text.rstrip(), "spans": spans}


def _generate_filler(rng: Random) -> str:
    words = (
        (
            rng.choice((rng.choice(_COMMON_WORDS), _fill_placeholder(rng, "word")))
            if rng.random() < 0.85
            else _fill_placeholder(rng, "Word")
        )
        for _ in range(rng.randint(0, 4))
    )
    return "".join(f"{word}{rng.choice(_TRAILING_PUNCTUATION)} " for word in words)


def _fill_placeholder(rng: Random, placeholder: str | None) -> str:
    def random_string(alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))

    match placeholder:
        case None:
            return rng.choice(digits)
        case "word":
            return random_string(ascii_lowercase, 3, 9)
        case "Word":
            return random_string(ascii_lowercase, 3, 9).title()
        case "byte":
            return str(rng.randint(0, rng.choice((20, 255, 255))))
        case "group":
            return rng.choice(digits) + random_string(digits + "abcdef", 2, 3)
        case "hex":
            return random_string(digits + "abcdef", 32, 64)
        case "code":
            return random_string(ascii_letters + digits, 15, 40) + rng.choice(digits)
        case "letters":
            return random_string(ascii_letters, 6, 40)
        case _ if placeholder in _PLACEHOLDER_VALUES:
            return rng.choice(_PLACEHOLDER_VALUES[placeholder])
    payload = random_string(digits, 15, 15)
    checksum_error = rng.randint(1, 9) if "failed" in placeholder else 0
    card_number = payload + str((checksum_error - luhn_sum(payload + "0")) % 10)
    separator = (
        " " if "spaced" in placeholder else "-" if "dashed" in placeholder else ""
    )
    return separator.join(re.findall("....", card_number))
