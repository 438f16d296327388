"""Helpers for building small test corpora. All texts are synthetic."""

from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from bunkhouse.operators.rows import create_small_dataframe

Row = tuple[int | None, str | None]

# Names that the operators use for their intermediate columns.
COLLIDING_COLUMNS = "doc_rank text_hash words template hash size place unit digest key bin pool owner start tile stack".split()


def make_corpus(spark: SparkSession, rows: list[Row], *extra_columns: str) -> DataFrame:
    """Create a documents DataFrame with extra columns, each containing its own name as a literal."""
    literals = {name: lit(name) for name in (*COLLIDING_COLUMNS, *extra_columns)}
    return create_small_dataframe(spark, rows, "doc_id long, text string").withColumns(
        literals
    )


def assert_extra_columns_preserved(rows: list[dict]) -> None:
    assert rows and all(row[name] == name for row in rows for name in COLLIDING_COLUMNS)


def generate_text(seed: object, num_words: int) -> str:
    """Generate random lowercase words that are effectively unique to the seed."""
    rng = Random(str(seed))
    return " ".join(
        "".join(rng.choices("bcdfglmnprstv", k=8)) for _ in range(num_words)
    )


def read_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
