from random import Random

import duckdb
import pytest

from lakemart.llm.line_dedup import dedup_lines
from tests.llm.corpus import (
    index_by_id,
    documents,
    sorted_rows,
    with_conflicting_columns,
)


def brute_force_line_dedup(texts, max_edits):
    """Deduplicate each line against all earlier ones. DuckDB counts bytes, so map é to e."""
    lines = [
        line.strip(" \t\r").replace("é", "e")
        for text in texts
        for line in text.split("\n")
    ]
    duplicate_positions = duckdb.execute(
        """
        WITH lines AS (SELECT unnest($1) AS line, unnest(range(len($1))) AS place)
        SELECT DISTINCT a.place FROM lines a JOIN lines b ON b.place < a.place
        WHERE a.line <> '' AND b.line <> '' AND levenshtein(a.line, b.line) <= $2
        """,
        [lines, max_edits],
    ).fetchall()
    keep_flags = iter(
        (position,) not in duplicate_positions for position in range(len(lines))
    )
    return [
        "\n".join(line for line in text.split("\n") if next(keep_flags))
        for text in texts
    ]


def generate_edited_lines(seed, long_line_lengths):
    """Generate texts from variants, up to four edits away, of lines over a three-letter alphabet."""
    rng, lines = Random(seed), ["", " ", ""]
    for length in (1, 2, 3, 5, 8, 15, 16, 17, 32, 33, 34, *long_line_lengths):
        base_line = "".join(rng.choices("abé", k=length))
        for _ in range(14):
            line = base_line
            for _ in range(rng.choice((0, 1, 1, 1, 2, 2, 3, 4))):
                offset = rng.choice((0, len(line) // 2, rng.randint(0, len(line))))
                line = (
                    line[:offset]
                    + rng.choice(("", "a", "x"))
                    + line[offset + rng.randint(0, 1) :]
                )
            lines.append(line + rng.choice(("", "", " \r")))
    rng.shuffle(lines)
    return ["\n".join(lines[start : start + 4]) for start in range(0, len(lines), 4)]


@pytest.mark.parametrize(
    "max_edits, long_lines", [(0, [300]), (1, [70, 150, 300]), (2, [60])]
)
def test_matches_brute_force_on_edited_lines(spark, max_edits, long_lines):
    texts = generate_edited_lines(max_edits, long_lines)
    actual = index_by_id(
        dedup_lines(documents(spark, texts), max_edits).select("doc_id", "text")
    )
    assert actual == dict(enumerate(brute_force_line_dedup(texts, max_edits)))


def test_handles_edge_cases_long_lines_and_extra_columns(spark, either_join):
    long_line = "".join(Random(1).choices("abcdefgh", k=300_000))
    cases = [
        ((None, "first"), "first", []),
        ((1, None), None, []),
        ((2, ""), "", []),
        ((3, "first!\n\nabcd\n\nabcd"), "\nabcd\n", [0, 4]),
        # "axbd" shares the deletion variant "abd" with "abcd" but is two edits away; "aybd" is one.
        ((4, "axbd\naybd"), "axbd", [1]),
        ((4, "axbd\naybd"), "axbd", [1]),
        ((5, long_line), long_line, []),
        ((6, f"{long_line[:290_000]}x{long_line[290_000:]}"), "", [0]),
        ((7, f"{long_line[:-2]}xx"), f"{long_line[:-2]}xx", []),
    ]
    docs_df = with_conflicting_columns(documents(spark, [row for row, _, _ in cases]))
    deduped_df = dedup_lines(docs_df)
    assert deduped_df.columns == [*docs_df.columns, "removed_lines"]
    expected = [(row[0], text, removed, "line") for row, text, removed in cases]
    result_df = deduped_df.select("doc_id", "text", "removed_lines", "line")
    assert sorted_rows(result_df) == sorted_rows(expected)


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(documents(spark, [])).collect() == []
