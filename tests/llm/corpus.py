"""Build small test corpora. All words, toxic terms, URLs and benchmark items are synthetic."""

import itertools
import random
import re
import string
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id long, text string"
TABLE_SCHEMAS = {
    "documents": f"{DOCUMENTS_SCHEMA}, source string",
    "labels": "doc_id long, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>",
}
WORDS = [
    "".join(letters)
    for letters in itertools.product("bdklmnrst", "aeio", "lnrs", "aeiou")
]
TOXIC_WORDS = ["zugwort", "zugwart", "quaffox", "vexxo"]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "One",
    "ÉTÉ İ \u212a 世界。🎧\u00a0x",
    "a\0b\x0bc\x1cd  e\n",
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "score fingerprint component_id text_hash count key row words shingle place weight piece "
    "length ids offset sequence_id shard block toxic training labels match host path rule vector "
    "rank item_id outcome _lookup_doc_id"
).split()


def make_df(spark: SparkSession, rows, ddl: str = DOCUMENTS_SCHEMA) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema."""
    return spark.createDataFrame(_to_arrow_table(rows, ddl), StructType.fromDDL(ddl))


def make_documents(spark: SparkSession, texts) -> DataFrame:
    """Create a documents DataFrame with ids starting at 0, plus the conflicting columns."""
    return with_conflicting_columns(make_df(spark, enumerate(texts)))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names could collide with an operator's internal columns."""
    return df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def write_corpus(data_dir: Path, **tables) -> str:
    """Write the corpus tables to ``data_dir`` and return its path. Omitted tables are empty."""
    for name, ddl in TABLE_SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(tables.get(name, []), ddl), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def prose(rng: random.Random, length: int) -> str:
    """Generate ``length`` random words, each followed by a period with probability 1/8."""
    return " ".join(
        rng.choice(WORDS) + "." * (rng.random() < 1 / 8) for _ in range(length)
    )


def insulting(rng: random.Random, length: int) -> str:
    """Generate random text with two toxic words inserted at random positions."""
    words = prose(rng, length).split()
    for _ in range(2):
        words.insert(rng.randrange(length), rng.choice(TOXIC_WORDS))
    return " ".join(words)


def split_words(
    text: str | None, word_pattern: str = r"[^\x20\x09-\x0D]+"
) -> list[str]:
    """Split text into words, lowercasing ASCII letters only."""
    lowercase_table = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    return re.findall(word_pattern, (text or "").translate(lowercase_table))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _to_arrow_table(rows, ddl: str) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
