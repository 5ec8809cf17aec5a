"""Generated text and edge-case rows for the corpus operator tests. All data is synthetic."""

import random
import re
import string
from itertools import accumulate, product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet

DOCUMENTS_SCHEMA = "doc_id long, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Two words",
    "É é\N{NO-BREAK SPACE}x \0 😀 ß\x1c\x85",
    "a a a a a a a a",
]

_SYLLABLES = "ba do ke li mu na po re si tu vel".split()
_WORDS = [
    "".join(parts) for count in (1, 2, 3) for parts in product(_SYLLABLES, repeat=count)
]
_ZIPF_CUM_WEIGHTS = list(accumulate(1 / rank for rank in range(3, len(_WORDS) + 3)))
_TABLE_SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    },
    "labels": {"doc_id": "int64", "quality": "int32", "toxic": "int32"},
    "benchmark": {"item_id": "int64", "text": "string"},
    "pages": {"page_id": "int64", "url": "string", "html": "string"},
}


def generate_prose(rng: random.Random, n_words: int) -> str:
    words = rng.choices(_WORDS, cum_weights=_ZIPF_CUM_WEIGHTS, k=n_words)
    sentences = []
    while words:
        length = rng.randint(5, 14)
        sentences.append(" ".join(words[-length:]).capitalize() + ".")
        del words[-length:]
    return " ".join(sentences)


def split_words(text: str | None, lower: bool = False) -> list[str]:
    translation_table = (
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase) if lower else {}
    )
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(translation_table))


def make_documents_df(spark, texts: list):
    return spark.createDataFrame(list(enumerate(texts)), DOCUMENTS_SCHEMA).coalesce(2)


def write_corpus(folder: Path, **tables: list[tuple]) -> str:
    """Write the corpus tables to ``folder``. Omitted tables are empty, and omitted trailing columns are null."""
    for name, schema in _TABLE_SCHEMAS.items():
        rows = [dict(zip(schema, row)) for row in tables.get(name, [])]
        pyarrow.parquet.write_table(
            pa.Table.from_pylist(rows, pa.schema(schema)), folder / f"{name}.parquet"
        )
    return str(folder)


def read_rows(folder: str, table_name: str) -> list[dict]:
    return pyarrow.parquet.read_table(f"{folder}/{table_name}.parquet").to_pylist()
