"""Small corpora for tests. All texts, names, numbers and credentials are synthetic."""

import random
import re
import zlib
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

Document = tuple[int | None, str | None]

SCHEMAS = {
    "documents": pa.schema({"doc_id": pa.int64(), "text": pa.string()}),
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
}
# Names that collide with the operators' own columns, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = (
    *(
        "words",
        "word",
        "row",
        "key",
        "text_hash",
        "position",
        "shingle",
        "fingerprint",
        "label",
    ),
    *(
        "Score",
        "toxicity",
        "spans",
        "ids",
        "n_tokens",
        "masked",
        "item",
        "count",
        "hash",
        "a.b",
    ),
)


def generate_text(seed: int, n_words: int) -> str:
    """Generate random words of one to three syllables, mixed with frequent stop words."""
    rng = random.Random(seed)
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeioué"
    ]
    return " ".join(
        (
            rng.choice(["the", "of", "and"])
            if rng.random() < 0.2
            else "".join(rng.choices(syllables, k=rng.randint(1, 3)))
        )
        for _ in range(n_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "One",
    "two WORDS",
    "Ünïcode ÉCOLE ΟΔΟΣ İstanbul. ǅ é J̌ 中文 😀 a b c\x1cd\x00e\x85f",
    "It's they'RE we'll?'s ''d 'tis 'r x'v 12.5% ½ ٣",
    "a<|endoftext|>b <|ENDOFTEXT|> <|startoftext|><|endoftext|> <|endoftext",
    "Mail ann.lee@example.org or call +1 (555) 010-9999.\nReleased under the MIT License.",
    "la " * 3000,
    "x" * 20_000,
    "7" * 20_000,
    generate_text(1, 60_000),
]
EDGE_CASE_DOCUMENTS: list[Document] = [
    *enumerate(EDGE_CASE_TEXTS),
    *[(100, generate_text(2, 80))] * 3,
    (101, generate_text(2, 80)),
    (102, generate_text(3, 40)),
    (102, generate_text(4, 40)),
    (None, generate_text(5, 40)),
    (-(2**62) - 1, generate_text(6, 40)),
    (2**62 + 1, generate_text(7, 40)),
]


def as_arrow(rows: list[tuple], table_name: str = "documents") -> pa.Table:
    schema = SCHEMAS[table_name]
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def frame(
    spark: SparkSession, rows: list[tuple], table_name: str = "documents"
) -> DataFrame:
    return spark.createDataFrame(as_arrow(rows, table_name))


def write_corpus(data_dir: Path, **tables: list[tuple]) -> str:
    """Write the three corpus tables, adding metadata and conflicting columns to ``documents``."""
    for table_name in SCHEMAS:
        table = as_arrow(tables.get(table_name, []), table_name)
        if table_name == "documents":
            for column in ("lang", "source", *CONFLICTING_COLUMN_NAMES):
                values = [None if i % 3 else column for i in range(len(table))]
                table = table.append_column(column, pa.array(values, pa.string()))
            lengths = [text and len(text) or None for text in table["text"].to_pylist()]
            table = table.append_column("n_chars", pa.array(lengths, pa.int64()))
        pq.write_table(table, data_dir / f"{table_name}.parquet")
    return str(data_dir)


def read_rows(data_dir: str, table_name: str = "documents") -> list[tuple]:
    table = pq.read_table(
        Path(data_dir, f"{table_name}.parquet"), columns=SCHEMAS[table_name].names
    )
    return list(zip(*table.to_pydict().values(), strict=True))


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", ascii_lower(text))


def held_out(doc_id: int | None, n_folds: int) -> bool:
    return doc_id is None or zlib.crc32(str(doc_id).encode()) % n_folds == 0


def sort_rows(rows) -> list[tuple]:
    """Return rows as tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)
