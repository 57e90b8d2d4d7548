"""Small test corpora. All text is synthetic, including the PII and low-quality content."""

import random
import re
import string
from collections.abc import Hashable, Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from classreel import definitions
from tests.support import run_sql, to_sorted_tuples

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "doc row row_no part rank score size digest content fingerprint line salt words count n_words spans".split()
DOCUMENT_SCHEMA = pa.schema(
    [("doc_id", pa.int64()), ("text", pa.string()), ("source", pa.string())]
)
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed: int, n_words: int) -> str:
    """Generate one line of synthetic sentences with a skewed word frequency distribution."""
    rng = random.Random(seed)
    ranks = [int(5_000 ** rng.random()) for _ in range(n_words)]
    words = [
        "".join(
            "ta ne ri so lu ma ke di po é".split()[int(digit)] for digit in str(rank)
        )
        for rank in ranks
    ]
    return " ".join(
        word + "." * (index % 9 == 8 or index == n_words - 1)
        for index, word in enumerate(words)
    )


def replace_word(text: str, index: int, word: str) -> str:
    """Return the text with the word at the given index replaced."""
    words = text.split(" ")
    return " ".join([*words[:index], word, *words[index + 1 :]])


def edge_case_documents() -> list[tuple]:
    """Return (doc_id, text, source) rows mixing normal text with nulls, blanks, a very long text, ties and duplicates."""
    article = generate_text(1, 400)
    return [
        *(
            (
                100 + n,
                f"{generate_text(100 + n, 60)}\n{generate_text(200 + n, 40)}",
                "abc"[n % 3],
            )
            for n in range(24)
        ),
        *(
            (200 + n, generate_text(300 + n, 80).upper().replace(" ", "!! "), "a")
            for n in range(8)
        ),
        (1, article, "a"),
        (2, article, "b"),
        (3, article.replace(" ", " \t", 5), "b"),
        (4, replace_word(article, 200, "changed"), None),
        (5, None, "a"),
        (6, "", None),
        (7, " \t\r\n\x0b\x0c", "empty"),
        (None, None, None),
        (None, generate_text(2, 50), "c"),
        (None, generate_text(3, 50), "c"),
        (None, article, "c"),
        (8, generate_text(4, 70), "Z"),
        (8, generate_text(4, 70), "Z"),
        (9, generate_text(5, 45), "é"),
        (9, generate_text(6, 45), "é"),
        (10, "\n".join(generate_text(1_000 + n, 300) for n in range(100)), "a"),
        (11, "One", "b"),
        (12, "ÉCOLE Straße \U0001f600 K İ \x1c x\x00y", "b"),
        (
            13,
            f"{generate_text(7, 30)}\nAll rights reserved.\nWrite to ann@example.org or 10.0.0.1.",
            "c",
        ),
        (
            -14,
            f"{generate_text(8, 30)} {generate_text(9, 14).upper()} {generate_text(10, 30)}\nall  RIGHTS reserved",
            "c",
        ),
    ]


def edge_case_benchmark() -> list[tuple]:
    """Return benchmark items of varying length, including nulls and duplicates."""
    texts = [
        generate_text(9, 14),
        generate_text(9, 14),
        generate_text(5, 45),
        "one!",
        None,
        "...",
        generate_text(11, 20),
    ]
    return [
        *zip([2, 10, 3, 4, 5, 6, 7], texts),
        (2, texts[0]),
        (None, generate_text(2, 12)),
    ]


def edge_case_labels() -> list[tuple]:
    """Return labels for the normal and all-caps documents, plus nulls, duplicates, a conflict and an unknown ID."""
    valid_labels = [
        *((100 + n, 1) for n in range(20)),
        *((200 + n, 0) for n in range(6)),
    ]
    return [*valid_labels, (100, 1), (None, 0), (1, None), (2, 0), (2, 1), (999, 0)]


def documents_table(rows: Iterable[tuple]) -> pa.Table:
    """Build a table from (doc_id, text[, source]) rows, adding lang, n_chars and CONFLICTING_COLUMNS."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )
    lengths = pa.array(
        [None if text is None else len(text) for text in table["text"].to_pylist()],
        pa.int64(),
    )
    table = table.append_column(
        "lang", pa.nulls(len(table), pa.string())
    ).append_column("n_chars", lengths)
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(
            name, pa.array([f"own {name}"] * len(table), pa.string())
        )
    return table


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a multi-partition documents DataFrame with sequential IDs starting at 0."""
    return spark.createDataFrame(documents_table(enumerate(texts))).repartition(
        3, "doc_id"
    )


def write_corpus(
    corpus_dir: Path,
    docs: Iterable[tuple] = (),
    labels: Iterable = (),
    benchmark: Iterable = (),
) -> str:
    """Write the documents, labels and benchmark tables as Parquet and return the directory path."""
    pq.write_table(documents_table(docs), corpus_dir / "documents.parquet")
    for name, rows, schema in [
        (
            "labels",
            labels,
            pa.schema([("doc_id", pa.int64()), ("quality", pa.int32())]),
        ),
        (
            "benchmark",
            benchmark,
            pa.schema([("item_id", pa.int64()), ("text", pa.string())]),
        ),
    ]:
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        pq.write_table(table, corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def read_rows(corpus_dir: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a corpus table as sorted tuples."""
    return to_sorted_tuples(
        pq.read_table(f"{corpus_dir}/{table}.parquet", columns=list(columns))
    )


def run_sql_definition(corpus_dir: str, name: str) -> pa.Table:
    """Run one of the package's SQL definitions against a corpus."""
    return run_sql(corpus_dir, definitions.build_statement(name))


def tokenize_whitespace(text: str | None, lower: bool = False) -> list[str]:
    """Split text on ASCII whitespace, optionally lowercasing A-Z."""
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER if lower else {})
    )


def tokenize_alphanumeric(text: str | None) -> list[str]:
    """Extract tokens of ASCII letters, digits and non-ASCII characters, lowercasing A-Z."""
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_ASCII_LOWER)
    )


def bitwise_majority(hashes: list[int]) -> int:
    """Return a mask of the bits set in more than half of the unsigned hashes."""
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict[Hashable, set]:
    """Map each node to its connected component."""
    components = {node: {node} for node in nodes}
    for source, target in edges:
        if components[source] is not components[target]:
            merged = components[source] | components[target]
            components.update(dict.fromkeys(merged, merged))
    return components
