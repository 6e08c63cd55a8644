"""Small synthetic documents and vectors for tests. Junk text is deliberately corrupted."""

import os
import random
from collections.abc import Sequence
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType
from tokenizers import Tokenizer

from tariffloom.schemas import DOUBLE, INT, LONG, STRING, build_schema
from tests.builders import frame

DOCUMENT_SCHEMA = build_schema(
    doc_id=LONG, text=STRING, lang=STRING, source=STRING, n_chars=LONG
)
LABEL_SCHEMA = build_schema(doc_id=LONG, quality=INT)
VECTOR_SCHEMA = build_schema(vec_id=LONG, embedding=ArrayType(DOUBLE))

# Names the operators use for output or intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    """a.b block bucket copies copy digest group hash key label labels matches n_words
    node predicted rank rate row score size target weight""".split()
)


def make_prose(seed: int, num_words: int) -> str:
    """Generate a deterministic sequence of synthetic words that differs for each seed."""
    rng = random.Random(seed)
    syllables = "ka lo mi ne ru sa ti vo wen dar".split()
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(num_words))


def make_junk_text(seed: int, num_words: int) -> str:
    """Generate low-quality text: uppercase words separated by symbols."""
    return make_prose(seed, num_words).upper().replace(" ", "$$$ ")


def replace_words(text: str, *positions: int, mark: str = "x") -> str:
    """Replace each word at ``positions`` with ``mark`` followed by its index."""
    return " ".join(
        f"{mark}{i}" if i in positions else word for i, word in enumerate(text.split())
    )


def document(
    doc_id: int | None, text: str | None, source: str | None = "web", lang="en"
) -> dict:
    """Build a row of the ``documents`` table."""
    n_chars = None if text is None else len(text)
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": n_chars,
    }


def make_documents_df(
    spark: SparkSession, rows: Sequence[dict | str | None], parts: int = 3
) -> DataFrame:
    """Create a partitioned DataFrame from rows or raw texts, using each text's index as its id."""
    rows = [
        row if isinstance(row, dict) else document(i, row) for i, row in enumerate(rows)
    ]
    return frame(spark, rows, DOCUMENT_SCHEMA).repartition(parts)


def vectors(spark: SparkSession, rows: Sequence) -> DataFrame:
    """Create a partitioned DataFrame from rows or raw vectors, using each vector's index as its id."""
    rows = [
        r if isinstance(r, dict) else vector(i, list(r)) for i, r in enumerate(rows)
    ]
    return frame(spark, rows, VECTOR_SCHEMA).repartition(3)


def vector(vec_id: int | None, embedding: list | None) -> dict:
    """Build a row of the ``embeddings`` table."""
    return {"vec_id": vec_id, "embedding": embedding}


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names conflict with those the operators use."""
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("theirs")))


def write_corpus(data_dir: Path, docs: list, labels: list, embeddings: list) -> str:
    """Write the three corpus tables to ``data_dir`` as Parquet."""
    table_schemas = {
        "documents": DOCUMENT_SCHEMA,
        "labels": LABEL_SCHEMA,
        "embeddings": VECTOR_SCHEMA,
    }
    for (name, schema), rows in zip(
        table_schemas.items(), (docs, labels, embeddings), strict=True
    ):
        table = pa.Table.from_pylist(rows, to_arrow_schema(schema))
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def stored(data_dir: str, table_name: str = "documents") -> list[dict]:
    """Read a Parquet table from ``data_dir`` as a list of rows."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


@cache
def plain_ids(file: str, text: str | None, end_id: int) -> list[int]:
    """Encode the full text directly with the tokenizers library and append ``end_id``."""
    return [*_tokenizer(file).encode(text or "", add_special_tokens=False).ids, end_id]


@cache
def _tokenizer(file: str) -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], file)))


_PASSAGE = make_prose(1, 70)

EDGE_CASE_DOCUMENTS = [
    document(-5, f"{make_prose(2, 30)}\n{_PASSAGE}\nReleased under the MIT License."),
    document(1, None),
    document(2, ""),
    document(3, " \t\n\x0b\x0c\r ", source=""),
    document(4, "One", source=None, lang=None),
    document(5, "ONE", source=None),
    document(6, "12 345 !!"),
    document(7, "Ünï\xa0code 回線 📶 é \x00 CC-BY cc by <|endoftext|>", "Ärger", "de"),
    document(8, f"{make_prose(3, 60_000)} {_PASSAGE}", "books"),
    document(9, "a" * 5_000),
    *[document(10, make_prose(4, 120))] * 3,
    document(11, make_prose(4, 120)),
    document(11, make_prose(5, 120), "books"),
    document(12, replace_words(make_prose(5, 120), 60).replace(" ", "\n")),
    document(13, "echo " * 300),
    document(None, make_prose(4, 120)),
    document(None, make_prose(6, 80)),
    document(None, None, None, None),
    document(2**62, f"{_PASSAGE} {make_prose(7, 90)}"),
    *(document(100 + n, make_prose(100 + n, 60), "books") for n in range(30)),
    *(document(200 + n, make_junk_text(200 + n, 60), lang="xx") for n in range(30)),
]

EDGE_CASE_LABELS = [
    {"doc_id": doc_id, "quality": quality}
    for doc_id, quality in [
        *[
            (None, 1),
            (1, 1),
            (4, None),
            (5, 7),
            (6, 0),
            (6, 1),
            (10, 1),
            (10, 1),
            (999, 0),
        ],
        *((100 + n, 1) for n in range(30)),
        *((200 + n, 0) for n in range(20)),
    ]
]

EDGE_CASE_VECTORS = [
    vector(None, [1.0, 1.0, 1.0]),
    vector(-20, [0.5, -0.25, 2.0]),
    vector(0, [1.0, 0.0, -0.001]),
    vector(1, [1.0, None, 0.0]),
    vector(2, [1.0, float("nan"), 0.0]),
    vector(3, [1.0, float("-inf"), 0.0]),
    *[vector(4, [3.0, 2.0, 1.0])] * 2,
    vector(5, [9.0, 9.0, 9.0]),
    vector(5, [2.0, 9.0, 9.0]),
    vector(20, None),
    vector(40, [0.0, 0.0, 0.0]),
    *(vector(41 + n, [0.75, 0.5, 0.5]) for n in range(30)),
    *map(
        vector, range(100, 130), np.random.default_rng(1).normal(size=(30, 3)).tolist()
    ),
]
