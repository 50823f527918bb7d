"""Small synthetic test corpora. All prose is generated from random syllables."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = {
    "aa": "ka lo mi ren tu sha vor en il da pe so".split(),
    "bb": "zsch ü tz keit pf ung ber äch ö ig".split(),
    "cc": "жи до ла ска вно при то ем ую".split(),
}

# Column names that the operators use internally.
CLASHING_COLUMNS = """content size start spans shard fingerprint component_id count host path label quality keep
    score rank term salt row copy item items item_id gram a.b""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "x",
    "two words",
    "\x00\x00\x00",
    "İ ẞ K \U0001f600     <|endoftext|>",
]


def generate_text(rng: random.Random, num_words: int, language: str = "aa") -> str:
    """Generate random sentences in which short words recur often and long words rarely."""
    words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.choice((1, 2, 3, 3, 4))))
        for _ in range(num_words)
    )
    return " ".join(word + rng.choice([""] * 12 + [".", ","]) for word in words)


def replace_random_words(rng: random.Random, text: str, num_replacements: int) -> str:
    """Return ``text`` with ``num_replacements`` randomly chosen words replaced."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = generate_text(rng, 1) + "q"
    return " ".join(words)


def generate_repetitive_texts(seed: int) -> list[str | None]:
    """Generate exact and near duplicates, shared passages, a boilerplate line, repeating patterns and edge cases."""
    rng = random.Random(seed)
    original = generate_text(rng, 120)
    passage = generate_text(rng, 60)
    line = generate_text(rng, 10)
    texts = [
        *EDGE_CASE_TEXTS,
        *[original] * 150,
        *(replace_random_words(rng, original, 2) for _ in range(150)),
    ]
    texts += [
        f"{generate_text(rng, 20)}\n{line}\n{generate_text(rng, 20)}"
        for _ in range(200)
    ]
    texts += [
        f"{generate_text(rng, size)} {passage}\t{generate_text(rng, 5, 'cc')}"
        for size in range(5)
    ]
    texts += [
        "ab " * 900,
        "ab " * 20,
        "\x00" * 400,
        "é" * 300,
        passage.replace(" ", "  \n"),
        generate_text(rng, 30) * 2,
    ]
    texts += [
        long_text := generate_text(rng, 12_000, "bb"),
        long_text[30_001:] + long_text[:500],
    ]
    rng.shuffle(texts)
    return texts


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame with three partitions from ``rows``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, arrow_schema)
    ).repartition(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            F.lit("extra").alias(name)
            for name in CLASHING_COLUMNS
            if name not in df.columns
        ),
    )


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    *extra_rows: tuple[int | None, str | None],
) -> DataFrame:
    """Create a DataFrame of ``texts`` (IDs from 0) and ``extra_rows``, with extra columns to test name collisions."""
    return with_clashing_columns(
        table(spark, "doc_id long, text string", [*enumerate(texts), *extra_rows])
    )
