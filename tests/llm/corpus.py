"""Small synthetic corpora and embeddings, including edge cases that every operator must handle."""

import os
import random
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from thermocast.llm.vocabulary import DEFAULT_TOKENIZER

# Column names that the operators use internally, or that need quoting.
CONFLICTING_COLUMN_NAMES = "row row_id key content position _id _route cell member room pool digest tokens a.b".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two  WORDS ",
    "İstanbul ΟΔΟΣ. Straße, é J̌ ́alone 日本語 🙂🙂 non breaking wide\x1cunit \x00nul",
    "it's 'S don't!'s a.'t 3.14 x1y ...dots!!?#$%&* a;b:c",
    "<|endoftext|> in<|startoftext|>side. <|ENDOFTEXT|> end.<|endoftext|>",
]


def generate_text(seed, n_words):
    """Generate sentences of synthetic words. The most frequent words are shared across texts."""
    rng = random.Random(seed)
    syllables = "ka lo mi ne ru sa ti vo".split()
    words = [
        "".join(rng.choices(syllables, k=rng.choice([1, 1, 2, 3, 4])))
        for _ in range(n_words)
    ]
    return " ".join(word + ("." if rng.random() < 0.08 else "") for word in words)


def make_edge_case_documents():
    """Return (id, text) pairs with edge-case texts, a very long text, a duplicate text, row and id, and null ids."""
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_text(1, 30_000),
                generate_text(2, 60),
                generate_text(2, 60),
                generate_text(3, 60),
            ]
        )
    )
    return [
        *rows,
        rows[-1],
        (rows[-1][0], generate_text(4, 60)),
        (None, generate_text(5, 60)),
        (None, None),
        (-7, generate_text(6, 60)),
    ]


def create_documents_df(spark, rows):
    """Create a DataFrame with ``doc_id`` and ``text`` columns."""
    ids, texts = zip(*rows) if rows else ((), ())
    return spark.createDataFrame(
        pa.table(
            {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
        )
    )


def create_embeddings_df(spark, rows, element_type=pa.float32()):
    """Create a DataFrame with ``vec_id`` and ``embedding`` columns."""
    ids, vectors = zip(*rows) if rows else ((), ())
    columns = {
        "vec_id": pa.array(ids, pa.int64()),
        "embedding": pa.array(vectors, pa.list_(element_type)),
    }
    return spark.createDataFrame(pa.table(columns))


def add_conflicting_columns(df, *extra_names):
    """Add columns with potentially conflicting names, each holding its own name as a literal."""
    return df.withColumns(
        {name: F.lit(name) for name in (*CONFLICTING_COLUMN_NAMES, *extra_names)}
    )


def assert_conflicting_columns_preserved(rows):
    """Assert that the conflicting columns are present and unchanged in every row."""
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMN_NAMES)


def read_table_rows(folder, name):
    """Read a sample table as a list of dictionaries."""
    return pq.read_table(Path(folder, f"{name}.parquet")).to_pylist()


@cache
def _tokenizer(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def reference_token_ids(text, name=DEFAULT_TOKENIZER):
    """Encode the full text directly with the ``tokenizers`` library and return its token ids."""
    return _tokenizer(name).encode(text or "", add_special_tokens=False).ids
