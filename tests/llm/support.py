"""Helpers for building small test corpora. All generated text is synthetic."""

import random
import string

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from tillhouse.llm.tables import SCHEMAS

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMN_NAMES = """
    id row count digest content salt _salt _listed _cut _encoded _range line site position other
    group size key host path rule score part speaker dialogue kept template tokens
""".split()


def make_arrow_table(name, rows):
    schema = to_arrow_schema(DataType.fromDDL(SCHEMAS[name]))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema=schema
    )


def table(spark, name, rows):
    """Build a corpus DataFrame from tuples, adding extra columns to expose name collisions.

    Missing values are null.
    """
    df = spark.createDataFrame(
        make_arrow_table(name, rows), DataType.fromDDL(SCHEMAS[name])
    )
    return df.withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra"))
    ).coalesce(3)


def documents(spark, texts):
    """Build a documents DataFrame from texts, with sequential ids starting at 0."""
    return table(spark, "documents", enumerate(texts))


def write_corpus(corpus_dir, **tables):
    """Write the corpus tables as Parquet files. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())), corpus_dir / f"{name}.parquet"
        )
    return str(corpus_dir)


def read_sample_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


class RandomTextGenerator(random.Random):
    """Generates random words and texts."""

    def words(self, count):
        return [
            "".join(self.choices(string.ascii_lowercase, k=6)) for _ in range(count)
        ]

    def text(self, count):
        return " ".join(self.words(count))

    def edited(self, text, num_edits):
        words = text.split()
        for index in self.sample(range(len(words)), num_edits):
            words[index] = self.text(1)
        return " ".join(words)
