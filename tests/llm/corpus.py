"""Helpers for building small corpus tables. All words and texts are synthetic test data."""

import random

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from filingdesk.llm.tables import SCHEMAS

SYLLABLES = "ba be bo da de di fa fe ko ku la le li ma mo na ne pa po ra re sa so ta tu vi".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "  two  spaces,\ttabs\r\n\n and a trailing run   ",
    "it's I'LL we've 12345 3.14 ①ﬁ",
    "<s> </s> <unk> <|endoftext|> ▁under▁ ▁",
    "naïve café 日本語のテキスト 😀👩‍👩‍👧 \x00\x1c\x85\xa0 \u2028 \u3000 x",
    "a" * 3000,
    " " * 500 + "\n" * 500,
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "id words word item group bucket score shard row address slot fingerprint tokens uses "
    "seed start hits toxic part speaker digest payload uri host path shape rule template"
).split()


def words(seed, count):
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def prose(seed, count=100):
    return " ".join(words(seed, count))


def replaced(text, *positions):
    """Return ``text`` with the words at ``positions`` replaced by out-of-vocabulary words."""
    return " ".join(
        f"x{i}" if i in positions else word for i, word in enumerate(text.split())
    )


def table(spark, name, rows):
    """Build a corpus DataFrame from tuples, filling omitted trailing columns with nulls."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    records = [dict(zip(schema.names, row, strict=False)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema)).coalesce(2)


def with_conflicting_columns(df):
    """Add dummy columns whose names collide with the operators' internal columns."""
    names = [name for name in CONFLICTING_COLUMNS if name not in df.columns]
    return df.withColumns(dict.fromkeys(names, F.lit("clutter")))


def documents(spark, rows):
    return with_conflicting_columns(table(spark, "documents", rows))


def collect_sorted_rows(df, *columns):
    """Collect rows as tuples, using a null-safe sort order."""
    return sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def sort_rows(rows):
    return sorted(rows, key=repr)
