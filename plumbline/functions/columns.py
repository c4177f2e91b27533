"""Column classes: every column is numeric, text or other.

The class decides which metrics apply: numeric columns get moments,
quantiles and outliers; text columns get distinct counts, lengths and a
mode; every non-numeric column gets top values.  Only the data type
matters, so numeric identifiers are profiled as measures.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC = "numeric"
TEXT = "text"
OTHER = "other"


@dataclass(frozen=True)
class ColumnInfo:
    position: int  # 1-based place in the schema
    name: str
    data_type: str
    cls: str

    @property
    def col(self) -> Column:
        return column(self.name)


def class_of(data_type: T.DataType) -> str:
    if isinstance(data_type, T.NumericType):
        return NUMERIC
    if isinstance(data_type, (T.StringType, T.VarcharType, T.CharType)):
        return TEXT
    return OTHER


def column(name: str) -> Column:
    """Reference a column by its exact name, even with dots, spaces or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def classify(schema: T.StructType, exclude: tuple[str, ...] | list[str] = ()) -> list[ColumnInfo]:
    """Classify the schema's columns, skipping grouping columns named in ``exclude``."""
    out = []
    for i, f in enumerate(schema.fields, start=1):
        if f.name in exclude:
            continue
        out.append(ColumnInfo(i, f.name, f.dataType.simpleString(), class_of(f.dataType)))
    return out


def numeric_columns(df: DataFrame, exclude=()) -> list[ColumnInfo]:
    return [c for c in classify(df.schema, exclude) if c.cls == NUMERIC]


def text_columns(df: DataFrame, exclude=()) -> list[ColumnInfo]:
    return [c for c in classify(df.schema, exclude) if c.cls == TEXT]


def non_numeric_columns(df: DataFrame, exclude=()) -> list[ColumnInfo]:
    return [c for c in classify(df.schema, exclude) if c.cls != NUMERIC]


def column_classes(spark: SparkSession, df: DataFrame) -> DataFrame:
    """One row per column: position, column, data_type (SQL name) and class.

    Only the schema is read; no Spark job runs over the rows.
    """
    rows = [(c.position, c.name, c.data_type, c.cls) for c in classify(df.schema)]
    return spark.createDataFrame(
        rows, "position int, column string, data_type string, class string"
    )


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
