"""Table helpers and synthetic text for the text operator tests."""

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barflow.llm.text import WORD_PATTERN
from tests.support import get_sample_data_dir

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

# Synthetic edge cases for splitting, counting and encoding text.
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "one",
    "Two WORDS",
    "two  words\n",
    "no\u00a0break\u2003space \x1c \x85 nul\x00byte",
    "ÉCOLE école 漢字 🙂🙂 e\u0301",
    "a\r\nb\r\na\r\n\n\nb\n \n \n# <b>|$5 & 7%*",
    "la " * 40,
    "x" * 3000,
)


def words(text: str | None) -> list[str]:
    """Split text into words."""
    return re.findall(WORD_PATTERN, text or "")


def generate_text(seed: int, n_words: int) -> str:
    """Generate synthetic words deterministically from a seed."""
    rng = random.Random(seed)
    syllables = [consonant + vowel for consonant in "bdklmnrst" for vowel in "aeiou"]
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(n_words))


def create_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Create a DataFrame from rows and a DDL schema."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def load_sample_table(name: str, scale: str = "sf0.001") -> pa.Table:
    """Load a sample table at the given scale factor."""
    return pq.read_table(f"{get_sample_data_dir(scale)}/{name}.parquet")


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for file in Path(data_dir).glob("*.parquet"):
            connection.sql(f"CREATE VIEW {file.stem} AS SELECT * FROM '{file}'")
        return connection.sql(statement).to_arrow_table()


def load_texts(data_dir: str) -> dict[int, str]:
    """Load document texts keyed by id, replacing nulls with empty strings."""
    rows = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    return {row["doc_id"]: row["text"] or "" for row in rows}


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
