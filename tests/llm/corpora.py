"""Helpers for building small test corpora. All text is synthetic, including the toxic and low-quality samples."""

import itertools
import os
import random
import re
import string

import duckdb
import pyarrow.parquet as pq
from pyspark.sql.types import StructType

from tests.support import make_arrow_table, make_dataframe

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
}
SYLLABLES = ["ka", "lo", "mi", "ne", "su", "ré", "to", "va", "di", "ün", "pe", "go"]
VOCABULARY = [
    "".join(parts)
    for size in (1, 2, 3)
    for parts in itertools.product(SYLLABLES, repeat=size)
]
CUMULATIVE_WEIGHTS = list(
    itertools.accumulate(1 / (rank + 20) for rank in range(len(VOCABULARY)))
)
INSULTS = ["zorkhead", "zorkface", "blarg", "snivelwit"]
ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def prose(seed, length=80):
    """Generate ``length`` random words with punctuation and line breaks."""
    words = random.Random(seed).choices(
        VOCABULARY, cum_weights=CUMULATIVE_WEIGHTS, k=length
    )
    separators = {0: ".\n", 11: ". ", 17: ", "}
    return "".join(
        word + separators.get((i + 1) % 23, " ") for i, word in enumerate(words)
    ).strip()


def junk(seed):
    words = prose(seed, 40).split()
    return [
        " | ".join(words),
        "### ".join(words),
        " ".join(word for word in words[:9] for _ in range(9)),
    ][seed % 3]


def insulting(seed, length=80):
    words = prose(seed, length).split(" ")
    rng = random.Random(seed)
    for insult in rng.sample(INSULTS, 2):
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "a a a a a a a a a a a a a a",
    "same line\nsame line\n \n \nsame line\r\nsame line ",
    "ÉCOLE école İstanbul ΟΔΟΣ straße 中文没有空格 😀😀 é ́x",
    "no break   wide　 space  ▁ ▁x \x85 next",
    "nul\x00byte \x1c \x1f control <s> </s> <unk> <|endoftext|> x<|startoftext|>y",
    "  leading, trailing  and   inner spaces \n\n\n",
    "#*$%&|<> 100% it's we'll 1234567 a_b-c",
    "x" * 5000,
    prose(1),
    prose(1),
    prose(2, 30_000),
]


def tokenize(text, pattern=r"[^\x20\x09-\x0D]+", lower=True):
    return re.findall(pattern, (text or "").translate(ASCII_LOWER if lower else {}))


def make_document_rows(texts):
    return [
        (doc_id, text, "en", f"src{doc_id % 3}", text and len(text) or 0)
        for doc_id, text in enumerate(texts)
    ]


def documents(spark, texts):
    return make_dataframe(spark, make_document_rows(texts), SCHEMAS["documents"])


def make_edge_case_documents(spark, *conflicting_cols):
    """Build a documents DataFrame of edge cases.

    It has a duplicate row, two texts with null IDs, a duplicate ID, an all-null row, and extra
    columns, including ``conflicting_cols``, to test for column name collisions.
    """
    rows = [
        *zip([1, 1, None, None, 2, 2], map(prose, [1, 1, 3, 4, 5, 6])),
        (None, None),
    ]
    extra_cols = [*conflicting_cols, "a.b", "row", "_aside"]
    schema = ", ".join(
        [SCHEMAS["documents"], *[f"`{name}` string" for name in extra_cols]]
    )
    return make_dataframe(
        spark,
        [(*row, None, None, None, *["mine"] * len(extra_cols)) for row in rows],
        schema,
    )


def write_corpus(folder, **rows_by_table):
    os.makedirs(folder, exist_ok=True)
    for name, schema in SCHEMAS.items():
        table = make_arrow_table(
            rows_by_table.get(name, []), StructType.fromDDL(schema)
        )
        pq.write_table(table, os.path.join(folder, f"{name}.parquet"))
    return str(folder)


def run_corpus_sql(statement, folder, **views):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'"
            )
        for name, query in views.items():
            connection.execute(f"CREATE VIEW {name} AS {query}")
        return connection.sql(statement).to_arrow_table()


def stored(folder, table_name):
    return pq.read_table(os.path.join(folder, f"{table_name}.parquet")).to_pylist()


def index_rows_by_key(df, key="doc_id"):
    rows = df.toArrow().to_pylist()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}
