from random import Random

import pytest

import corpus_pipeline
from lakemart.runtime import create_small_df
from tests.llm.corpus import index_by_id, with_conflicting_columns, words
from tests.llm.test_toxicity import corpus

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LEAKED_TEXT = "which of these ten made up words comes last here"


def write_tables(spark, folder, texts, labels):
    rows = [
        (doc_id, text, None, None, text and len(text) or None) for doc_id, text in texts
    ]
    tables = {
        "documents": with_conflicting_columns(
            create_small_df(spark, rows, DOCUMENT_SCHEMA)
        ),
        "labels": create_small_df(spark, labels, "doc_id long, toxic int"),
        "benchmark": create_small_df(
            spark, [(1, LEAKED_TEXT)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def staged(spark, tmp_path_factory):
    """Return the pipeline input and each stage's output, keyed by stage name."""
    rng = Random(1)
    base_tokens = words(rng, 200)
    texts = [
        *enumerate(corpus(5, 300)),
        (1001, "shared footer line\n" + " ".join(base_tokens)),
        (1002, " ".join([*base_tokens[:-1], "changed"]) + "\nshared footer line!"),
        (1003, "shared footer line"),
        (1004, f"{' '.join(words(rng, 50))} {LEAKED_TEXT}"),
        (1005, None),
        (1006, ""),
        (1007, "the same row twice"),
        (1007, "the same row twice"),
        (None, "a text without an id"),
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(200)]
    folder = write_tables(spark, tmp_path_factory.mktemp("tables"), texts, labels)
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    results = {"input": docs_df}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, folder).write.parquet(f"{folder}/{name}")
        results[name] = docs_df = spark.read.parquet(f"{folder}/{name}")
    return results


def test_each_stage_drops_expected_documents(staged):
    ids_per_stage = [{row.doc_id for row in df.collect()} for df in staged.values()]
    dropped_ids = [
        before - after for before, after in zip(ids_per_stage, ids_per_stage[1:])
    ]
    assert dropped_ids == [set(range(0, 300, 5)), {1003}, {1002}, {1004}, set()]


def test_all_stages_except_last_preserve_schema(staged):
    assert all(df.dtypes == staged["input"].dtypes for df in list(staged.values())[:-1])


def test_n_chars_is_updated_for_rewritten_texts(staged):
    row = staged["line_dedup"].where("doc_id = 1002").first()
    assert row.text.endswith("changed") and row.n_chars == len(row.text)


def test_tokenization_round_trips_retained_texts(staged):
    retained_texts = index_by_id(staged["decontamination"].select("doc_id", "text"))
    decoded_texts = index_by_id(staged["sentencepiece"].select("doc_id", "decoded"))
    assert decoded_texts == {
        doc_id: text or "" for doc_id, text in retained_texts.items()
    }


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])).collect()
        == []
    )
