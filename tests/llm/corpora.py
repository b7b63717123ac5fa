"""Small test corpora. All texts are synthetic, and any corruption is intentional."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from pathlib import Path
from random import Random

import pyarrow.parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from changefeed.llm.tables import CORPUS_SCHEMAS
from tests.building import arrow_table, make_df

SCHEMAS = {
    name: schema.replace(" long", " bigint") for name, schema in CORPUS_SCHEMAS.items()
}

# Column names that the operators use internally, plus one that needs quoting.
COLLIDING_COLUMN_NAMES = (
    "key row size serial queue pass lot weight target fingerprint group leader shard slot rank one axis_0 sketch piece "
    "start length offset part meta token_ids gram count tally language perplexity KEPT n_words counts is_good score "
    "lang_pred excerpt a.b"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, num_words: int) -> str:
    rng = Random(seed)
    syllables = "ka lo mi ren tu sa ber no vi da el po".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def edge_case_documents() -> list[tuple]:
    """Return edge-case document rows.

    Covers nulls in every column, empty and very long texts, a skewed source, and duplicate texts, rows and IDs.
    """
    texts = [
        None,
        "",
        " \t\n\x0b",
        "One",
        "one two three",
        "ÉÀ no\xa0split 😀 İ\x1c x\r\ny z",
        "12 34 !",
        generate_text(0, 30_000),
    ]
    texts += [generate_text(1, 400)] * 3 + [
        generate_text(1, 400).upper(),
        generate_text(1, 400) + " more",
    ]
    texts += [generate_text(seed, 20 + 7 * seed) for seed in range(2, 30)]
    sources = ["hot", "hot", "b", None, "hot", "B", "😀"]
    languages = ["en", "de", "en", None]
    rows = [
        (
            3 * i - 5,
            text,
            languages[i % 4],
            sources[i % 7],
            None if text is None else len(text),
        )
        for i, text in enumerate(texts)
    ]
    return [
        *rows,
        rows[20],
        rows[20],
        (rows[21][0], *rows[22][1:]),
        (None, generate_text(99, 50), "en", "b", 7),
        (None,) * 5,
    ]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a documents DataFrame, adding columns with colliding names and a non-comparable map column."""
    extras = [lit("extra").alias(name) for name in COLLIDING_COLUMN_NAMES]
    return make_df(spark, SCHEMAS["documents"], rows).select(
        "*", *extras, create_map(lit(1), lit(2)).alias("map")
    )


def from_texts(
    spark: SparkSession, texts: Iterable[str | None], lang: str | None = "en"
) -> DataFrame:
    return documents(
        spark, [(doc_id, text, lang, "source", 0) for doc_id, text in enumerate(texts)]
    )


def write_corpus(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write the given rows to a data folder, leaving the other corpus tables empty."""
    for name, schema in SCHEMAS.items():
        pyarrow.parquet.write_table(
            arrow_table(schema, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


def stored_rows(data_dir: str | Path, table_name: str) -> list[dict]:
    return pyarrow.parquet.read_table(
        Path(data_dir, f"{table_name}.parquet")
    ).to_pylist()
