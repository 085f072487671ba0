"""Synthetic test documents: random text, exact and near duplicates, and edge cases."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfrank.session import create_local_dataframe

_SYLLABLES = "the ing er on an re tion st en ou ly ed at ble".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "\n\n",
    "one",
    "ONE",
    "two words",
    "Two\xa0words with\N{EM SPACE}odd\x1cspaces\x85",
    "İstanbul \N{KELVIN SIGN}elvin ÉCOLE école e\N{COMBINING ACUTE ACCENT}cole",
    "nul\x00inside and after\x00 " * 12,
    "\U0001f600 日本語の文 " * 30,
    "a" * 333,
    "echo " * 80,
    "it's <|endoftext|> 12,345  it'S\n\n  done ",
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "shard text_hash words lines line key kept flips doc edges score grade verdict band script "
    "n_words n_tokens token_ids kept_text n_dropped component_id item_id template payload archive"
).split()


def generate_text(seed: object, n_words: int) -> str:
    """Generate random pseudo-words, deterministic for a given seed."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def apply_random_edits(text: str, seed: object, n_edits: int) -> str:
    """Apply ``n_edits`` random word substitutions, insertions or deletions to the text."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        new_word = f"x{rng.randrange(10**6)}"
        words[index : index + 1] = rng.choice(
            [[new_word], [new_word, words[index]], []]
        )
    return " ".join(words)


def generate_mixed_texts() -> list[str | None]:
    """Generate duplicated edge cases, exact and near duplicates, boilerplate and one long text."""
    originals = [generate_text(seed, 20 + 9 * seed) for seed in range(25)]
    footer = "All Rights Reserved by the made-up press"
    passage = generate_text("passage", 60)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *originals,
        *originals[::4],
        *(
            apply_random_edits(text, n, n)
            for n in (1, 2, 5)
            for text in originals[5::3]
        ),
        *(
            f"{generate_text(-n, 30)}\n{footer}\n{passage} {generate_text(n + 50, 9)}"
            for n in range(1, 7)
        ),
        f" {footer.upper()}\t\r\n\n{footer}\ncc by CC-BY, the general public license",
        "\n".join(generate_text(f"line {n % 700}", 25) for n in range(800)),
    ]
    random.Random(0).shuffle(texts)
    return texts


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame from (ID, text) rows, with extra columns to expose name collisions."""
    docs_df = create_local_dataframe(spark, rows, "doc_id long, text string").coalesce(
        3
    )
    return docs_df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("in the way")))


def write_synthetic_corpus(data_dir: Path) -> str:
    """Write a corpus with the mixed texts as its documents and pages, and return its path."""
    texts = generate_mixed_texts()
    ids = [3 * index - 20 for index in range(len(texts))]
    tables = {
        "documents": {
            "doc_id": ids,
            "text": texts,
            "lang": [("en", None, "xx")[n % 3] for n in range(len(ids))],
            "source": [None if n % 2 else "web" for n in ids],
            "n_chars": [text and len(text) or None for text in texts],
        },
        "pages": {
            "page_id": ids,
            "url": [f"http://example.org/{n}" for n in ids],
            "html": texts,
        },
        "labels": {
            "doc_id": ids[:4],
            "quality": [1, 1, None, 1],
            "toxic": [0, 0, 1, None],
        },
        "benchmark": {
            "item_id": [1, 2, None],
            "text": [generate_text(3, 47), None, ""],
        },
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")
    return str(data_dir)
