"""Tokenisation, candidate span generation and span-level feature hashing for the PII model."""

import re
import zlib
from collections.abc import Iterable

import numpy as np

from lakemart.llm.batches import mix64, lengths_to_offsets

MAX_SPAN_TOKENS = 16
NUM_BUCKETS = 1 << 18

# Cue words that may precede a person's name.
NAME_CUES = ("mr", "mrs", "ms", "dr", "prof", "dear", "name", "signed", "regards")
# Cue words that may precede a credential.
SECRET_CUES = (
    "password",
    "passwd",
    "pwd",
    "passphrase",
    "secret",
    "token",
    "key",
    "apikey",
)
# Matches every line that contains an anchor token, so other lines can skip tokenisation.
ANCHOR_PREFILTER_PATTERN = (
    rf"(?i)[0-9@]|(^|[^a-z])(dot|{'|'.join(NAME_CUES + SECRET_CUES)})([^a-z]|$)"
)

_TOKEN_PATTERN = re.compile(r"[^\W_]+|\S")
_CONTEXT_WINDOW = 3
# In `"password": "value"`, the value is the fourth token after the cue.
_SECRET_CUE_WINDOW = 4
_HASH_BASE = 0x9E3779B97F4A7C15
_LUHN_DOUBLED_DIGITS = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)
_TOKEN_ATTRIBUTES = "word shape kind digits letters at over_255 luhn shifted_luhn anchor cue secret_cue title"
_TOKEN_DTYPE = np.dtype([(name, np.int64) for name in _TOKEN_ATTRIBUTES.split()])


def luhn_sum(digits: str) -> int:
    """Return the Luhn sum of an ASCII digit string, a multiple of ten for a valid card number."""
    return sum(map(int, digits[::-2])) + sum(
        _LUHN_DOUBLED_DIGITS[int(digit)] for digit in digits[-2::-2]
    )


def over_255(digits: str) -> bool:
    """Return whether an ASCII digit string of any length is too large for an IPv4 octet."""
    return int(digits.lstrip("0")[:4] or 0) > 255


def _extract_token_attributes(token: str) -> tuple:
    """Return a token's attribute values in `_TOKEN_ATTRIBUTES` order."""
    digits = re.sub("[^0-9]", "", token)
    lower = token.lower()
    if not token.isalnum():
        kind = shape = token
    elif token == digits:
        kind, shape = "number", f"number {min(len(token), 20)}"
    elif digits:
        kind, shape = "code", f"code {min(len(token), 32).bit_length()}"
    else:
        kind, shape = "word", "Word" if token[0].isupper() else "word"
    return (
        *(
            zlib.crc32(text.encode())
            for text in (shape if digits else lower, shape, kind)
        ),
        len(digits),
        kind in ("code", "word"),
        token == "@",
        over_255(digits),
        luhn_sum(digits),
        luhn_sum(digits + "0"),
        bool(digits) or lower in ("@", "dot"),
        lower in NAME_CUES,
        lower in SECRET_CUES,
        shape == "Word",
    )


class TokenSequence:
    """Tokens from multiple lines, concatenated with empty padding tokens between lines.

    A candidate span has at most `MAX_SPAN_TOKENS` tokens from a single line and includes an anchor:
    a token containing a digit, an at sign, the word "dot", a capitalised word shortly after one of
    the `NAME_CUES`, or any word shortly after one of the `SECRET_CUES`.
    """

    def __init__(self, lines: Iterable[str]):
        padding = [(0, -1, 0, 0)] * _CONTEXT_WINDOW
        vocab, rows = {"": 0}, list(padding)
        for line_index, line in enumerate(lines):
            for token in _TOKEN_PATTERN.finditer(line):
                rows.append(
                    (vocab.setdefault(token[0], len(vocab)), line_index, *token.span())
                )
            rows += padding
        token_ids, self.line, self.start, self.end = np.array(rows).T
        self._token = token = np.array(
            [_extract_token_attributes(text) for text in vocab], _TOKEN_DTYPE
        )[token_ids]
        self._glued = (self.start == np.roll(self.end, 1)) & (self.start > 0)

        name_cue_counts = sum(
            np.roll(token["cue"], distance)
            for distance in range(1, _CONTEXT_WINDOW + 1)
        )
        secret_cue_counts = sum(
            np.roll(token["secret_cue"], distance)
            * (np.roll(self.line, distance) == self.line)
            for distance in range(1, _SECRET_CUE_WINDOW + 1)
        )
        counts = {name: token[name] for name in ("digits", "letters", "at", "over_255")}
        counts |= {"gap": self.line < 0, "glued": self._glued}
        counts["anchor"] = (
            token["anchor"]
            + token["title"] * name_cue_counts
            + token["letters"] * secret_cue_counts
        )
        self._before = {
            name: lengths_to_offsets(values) for name, values in counts.items()
        }
        # A token's contribution to a Luhn sum depends on the parity of the digit count after it.
        parity = self._before["digits"][1:] % 2
        luhn_terms = (
            np.where(parity == end_parity, token["luhn"], token["shifted_luhn"])
            for end_parity in (0, 1)
        )
        self._luhn_before = np.stack(
            [lengths_to_offsets(terms) for terms in luhn_terms]
        )

        powers = np.cumprod(np.full(len(token_ids), _HASH_BASE, np.uint64))
        self._inverse_powers = np.cumprod(
            np.full(len(token_ids), pow(_HASH_BASE, -1, 1 << 64), np.uint64)
        )
        self._running_hash = {
            name: np.cumsum(_combine_hashes(token[name], self._glued) * powers)
            for name in ("shape", "kind")
        }

    def __len__(self) -> int:
        return len(self.line)

    def candidates(self, start: int, stop: int) -> tuple[np.ndarray, np.ndarray]:
        """Return start and end token indices of the candidate spans starting in `[start, stop)`."""
        starts = np.repeat(np.arange(start, min(stop, len(self))), MAX_SPAN_TOKENS)
        ends = np.minimum(
            starts + 1 + np.arange(len(starts)) % MAX_SPAN_TOKENS, len(self)
        )
        is_candidate = (self._sum("anchor", starts, ends) > 0) & (
            self._sum("gap", starts, ends) == 0
        )
        return starts[is_candidate], ends[is_candidate]

    def features(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return one row of hashed feature bucket indices per span."""
        word, shape, kind = (self._token[name] for name in ("word", "shape", "kind"))
        no_space_before = self._glued
        last_indices = ends - 1
        shape_hashes, kind_hashes = (
            self._sequence(name, starts, last_indices) for name in ("shape", "kind")
        )
        num_digits = np.minimum(self._sum("digits", starts, ends), 20)
        num_words = np.minimum(self._sum("letters", starts, ends), 4)
        num_spaces = np.minimum(
            last_indices - starts - self._sum("glued", starts + 1, ends), 5
        )
        parity = self._before["digits"][ends] % 2
        passes_luhn = (
            self._luhn_before[parity, ends] - self._luhn_before[parity, starts]
        ) % 10 == 0
        log_length = np.log2(self.end[last_indices] - self.start[starts]).astype(int)
        templates = (
            (np.zeros_like(starts),),
            (shape_hashes,),
            (kind_hashes,),
            (kind_hashes, self._sum("over_255", starts, ends) > 0),
            (num_digits, num_words > 0),
            (np.digitize(num_digits, (13, 20)), num_words > 0, passes_luhn),
            (self._sum("at", starts, ends), num_spaces > 0),
            (num_words, num_spaces),
            (ends - starts, log_length),
            (shape[starts], shape[last_indices]),
            (word[starts],),
            (word[last_indices],),
            (word[last_indices], shape[starts]),
            *((word[starts - distance],) for distance in range(1, _CONTEXT_WINDOW + 1)),
            (word[starts - 2], word[starts - 1]),
            (word[ends],),
            (
                kind[starts],
                shape[starts - 1],
                no_space_before[starts],
                no_space_before[starts - 1],
            ),
            (
                kind[last_indices],
                shape[ends],
                no_space_before[ends],
                no_space_before[ends + 1],
            ),
        )
        hashes = [
            _combine_hashes(*parts, template_id)
            for template_id, parts in enumerate(templates)
        ]
        return (np.stack(hashes, axis=1) % np.uint64(NUM_BUCKETS)).astype(np.int32)

    def _sum(self, attribute: str, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return self._before[attribute][ends] - self._before[attribute][starts]

    def _sequence(
        self, attribute: str, starts: np.ndarray, last_indices: np.ndarray
    ) -> np.ndarray:
        """Return a rolling hash of each span's `attribute` values and inter-token spacing."""
        prefix_hashes = self._running_hash[attribute]
        tail_hashes = (
            prefix_hashes[last_indices] - prefix_hashes[starts]
        ) * self._inverse_powers[starts]
        return _combine_hashes(self._token[attribute][starts], tail_hashes)


def _combine_hashes(first: np.ndarray, *others: np.ndarray | int) -> np.ndarray:
    hashes = mix64(first.astype(np.uint64) + np.uint64(1))
    for other in others:
        hashes = mix64(hashes + np.asarray(other).astype(np.uint64))
    return hashes
