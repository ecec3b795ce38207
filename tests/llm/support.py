"""Small test corpora and helpers. All text is synthetic."""

import os
from random import Random

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING"

# Names of the operators' temporary columns, plus one that needs quoting.
CLASHING_COLUMNS = [
    "counts",
    "_counts",
    "profile",
    "row",
    "label",
    "size",
    "node",
    "shard",
    "a.b c",
]


def prose(seed, num_words=120):
    """Generate sentences of random pseudo-words."""
    rng = Random(seed)
    syllables = "ba ce di fo gu ka le mi no pu ra se ti vo wu".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    sentences = (
        " ".join(words[i : i + 11]).capitalize() + "." for i in range(0, num_words, 11)
    )
    return "".join(sentence + rng.choice("   \n") for sentence in sentences).strip()


def junk_text(seed):
    """Generate one of several kinds of low-quality text, selected by the seed."""
    words = prose(seed, 60 + seed % 90).split()
    return [
        " ".join(f"{word}$$$" for word in words),
        " ".join(f"{word.upper()}!!" for word in words),
        " | ".join(words),
        " ".join(word for word in words for _ in range(3)),
    ][seed % 4]


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "one"),
    (5, prose(5)),
    (5, prose(5)),
    (6, prose(5)),
    (None, prose(7)),
    (8, "İß \u00a0 \u2028 \U0001f600\x00 é\u0301 <|endoftext|> <s>"),
    (-9, prose(9, 30_000)),
]


def with_clashing_columns(df):
    return df.withColumns({name: lit("own") for name in CLASHING_COLUMNS})


def preserves_input_columns(rows):
    return all(row[name] == "own" for row in rows for name in CLASHING_COLUMNS)


def read_table_rows(data_dir, table_name):
    return pq.read_table(os.path.join(data_dir, f"{table_name}.parquet")).to_pylist()


def held_out_accuracy(predictions, data_dir, label_col):
    labels = {
        row["doc_id"]: row[label_col] for row in read_table_rows(data_dir, "labels")
    }
    eval_rows = [row for row in predictions if row.held_out and row.doc_id in labels]
    return sum(row.predicted == labels[row.doc_id] for row in eval_rows) / len(
        eval_rows
    )
