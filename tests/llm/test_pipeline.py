"""Test the pipeline end to end on a synthetic corpus with injected data quality issues."""

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from linkloom.llm.corpus import PACKING_TOKENIZER, read_table, tokenizer_file
from linkloom.llm.packing import TOKEN_TYPE
from linkloom.sources.scratch import materialize
from tests.brute_force import group_by
from tests.llm.support import (
    junk_text,
    preserves_input_columns,
    prose,
    with_clashing_columns,
)
from tests.support import write_parquet

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"

CLEAN_TEXTS = {doc_id: prose(doc_id, 100 + doc_id) for doc_id in range(100)} | {
    None: prose(-1, 20_000)
}
INJECTED_TEXTS = [
    (200, CLEAN_TEXTS[1]),
    (201, CLEAN_TEXTS[2].replace(" ", " extra ", 1)),
    (3, CLEAN_TEXTS[3]),
    (202, f"{prose(202)} Write to jo@mail.example today."),
    (203, None),
    (204, ""),
    (205, "Too short to keep."),
    (206, f"{prose(206, 30)} {prose(207, 100)} {prose(206, 30)}"),
]


def write_corpus(corpus_dir, texts):
    rows = [(doc_id, text, None, "site", len(text or "")) for doc_id, text in texts]
    write_parquet(corpus_dir / "documents.parquet", SCHEMA, rows)
    labels = [(doc_id, int(doc_id < 100)) for doc_id in range(140) if texts]
    write_parquet(
        corpus_dir / "labels.parquet", "doc_id BIGINT, quality BIGINT", labels
    )
    return str(corpus_dir)


@pytest.fixture(scope="module")
def corpus(tmp_path_factory):
    texts = [
        *CLEAN_TEXTS.items(),
        *((doc_id, junk_text(doc_id)) for doc_id in range(100, 150)),
        *INJECTED_TEXTS,
    ]
    return write_corpus(tmp_path_factory.mktemp("corpus"), texts)


def test_output_is_filtered_deduplicated_and_redacted(spark, corpus):
    tokenizer = Tokenizer.from_file(tokenizer_file(PACKING_TOKENIZER))
    rows = corpus_pipeline.run(spark, corpus).orderBy("start").collect()
    texts = {
        doc_id: tokenizer.decode(
            np.frombuffer(b"".join(p.token_ids for p in pieces), TOKEN_TYPE)[:-1]
        )
        for doc_id, pieces in group_by(rows, lambda row: row.doc_id).items()
    }
    assert texts == CLEAN_TEXTS | {202: f"{prose(202)} Write to [EMAIL] today."}


def test_all_stages_except_last_preserve_schema(spark, corpus):
    docs = with_clashing_columns(read_table(spark, corpus, "documents"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_dtypes = docs.dtypes
        docs = materialize(stage(spark, docs, corpus))
        assert docs.dtypes == input_dtypes
    rows = docs.collect()
    assert preserves_input_columns(rows) and all(
        row.n_chars == len(row.text) for row in rows
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).collect() == []
