"""Helpers for building small test corpora. All words and texts are synthetic."""

import random

import pandas as pd
import pyarrow as pa

from tastekin.sources.tables import table_path
from tests.folders import create_df

TEXTS_SCHEMA = "doc_id bigint, text string"

# Names that the operators use internally for temporary columns.
CLASHING_COLUMNS = (
    "row document key draw weight count label level position host verdict kept".split()
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "!!! ???",
    "x",
    "Émile É İ ß 😀 a\u00a0b\x0bc\x1cd\x00e",
]


def vocabulary(
    size: int, seed: int = 0, letters: str = "abdefgiklmnoprstu"
) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(size)]


def generate_text(rng: random.Random, words: list[str], n_words: int) -> str:
    """Generate text by sampling ``words`` with Zipfian weights, the first being the most frequent."""
    frequencies = [1 / rank for rank in range(1, len(words) + 1)]
    return " ".join(rng.choices(words, frequencies, k=n_words))


def create_texts_df(spark, texts):
    return create_df(spark, enumerate(texts), TEXTS_SCHEMA)


def with_clashing_columns(df):
    return df.selectExpr(
        "*", *(f"'mine' AS {name}" for name in CLASHING_COLUMNS), "'mine' AS `a.b`"
    )


def assert_clashing_columns_kept(result) -> None:
    rows = result.toArrow().to_pylist()
    assert rows and all(
        row[name] == "mine" for row in rows for name in [*CLASHING_COLUMNS, "a.b"]
    )


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def read_pandas_table(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(table_path(data_dir, name))


def to_string_array(texts) -> pa.Array:
    return pa.array(texts, pa.string())


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out
