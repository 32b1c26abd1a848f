"""Small test corpora. All texts, URLs and labels are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = [
    "_work",
    "count",
    "size",
    "key",
    "group",
    "words",
    "copies",
    "weight",
    "odd.name",
]
# A null id, a duplicate row, and two different rows with the same id.
INVALID_ID_DOCS = [
    (None, "no id"),
    (1, "twice"),
    (1, "twice"),
    (2, "lesser"),
    (2, "the greater"),
]
INVALID_ID_DOCS += [(3, None)]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(rng: random.Random, num_words: int, vocabulary: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = random_text(rng, 1)
    return " ".join(words)


def documents(spark: SparkSession, rows: Iterable, parts: int = 3) -> DataFrame:
    """Build a documents DataFrame from texts (ids start at 0) or (id, text[, source]) tuples."""
    tuples = (row if isinstance(row, tuple) else (n, row) for n, row in enumerate(rows))
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in tuples], schema
    )
    return spark.createDataFrame(table).repartition(parts)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})


def edge_case_texts() -> list[str | None]:
    """Return nulls, blanks, unusual whitespace and Unicode, duplicates, and two very long texts."""
    rng = random.Random(1)
    passage = random_text(rng, 60)
    page = random_text(rng, 120)
    long_text = random_text(rng, 40_000)
    texts = [
        None,
        None,
        "",
        " \t\r\n",
        "\n\n",
        "a",
        "A",
        "a b",
        "ab",
        "a\x0bb\x0c",
        "a\xa0b",
    ]
    texts += [
        "É",
        "é",
        "İ",
        "\N{CLAPPER BOARD} <b> #1 | 5%",
        "a b c d",
        "a b c d e",
        "\0 x",
    ]
    texts += [
        "ha " * 300,
        "ha " * 200,
        "one two\none two\n\n\n one two",
        long_text,
        f"{long_text} end",
    ]
    texts += [page, page.replace(" ", "\r\n"), page.upper(), page.replace(" ", "  ")]
    texts += [apply_random_edits(rng, page, num_edits) for num_edits in range(12)]
    for n in range(30):
        footer = rng.choice(["Écrit: Sign up", " Écrit: SIGN UP\t", "écrit: sign up"])
        shared = " ".join(passage.split()[n % 5 : 48 + n % 13])
        texts.append(
            f"{random_text(rng, 3 * n)}\n{footer}\n{shared} {random_text(rng, n)}\n{footer}"
        )
    return texts


def write_edge_case_corpus(data_dir: Path) -> str:
    rng, texts = random.Random(2), edge_case_texts()
    ids = [-(2**63), 2**63 - 1, *rng.sample(range(-50, 500), len(texts) - 2)]
    sources = rng.choices(["a", "B", "é", None], [8, 1, 1, 2], k=len(texts))
    hosts = [
        "example.org",
        "M.Example.ORG",
        "badexample.org",
        "org",
        "x.com",
        "x.com:80",
        "É.org",
    ]
    hosts += [""]
    paths = ["", "/", "/es", "/es/", "/ES/", "/en/1", "/en/12?q#f", "/fr/a", "/de/\n"]
    paths += ["?/de/", "#/"]
    urls = [f"https://{host}{path}" for host in hosts for path in paths]
    urls += [
        None,
        "",
        "example.org/es/",
        "a?b=http://x.com/de/://y.org/",
        f"x://{'a.' * 9999}org/",
    ]
    tables = {
        "documents": {"doc_id": ids, "text": texts, "source": sources},
        "pages": {"page_id": list(range(len(urls))), "url": urls},
        "labels": {
            "doc_id": ids[:4],
            "quality": [1, 0, None, 1],
            "toxic": [0, None, 0, 0],
        },
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")
    return str(data_dir)
