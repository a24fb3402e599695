"""Small synthetic corpora and helpers for the tests."""

import random
import string
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from wardflow.sources.scratch import scratch_path

# Column names the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = [
    *"text_key facts FACTS_ words start block place sort_key pieces lines bytes spans".split(),
    *"score rate copies kept count label leader n_words n_rows".split(),
    "a.b `c",
]


def generate_text(seed, n_words, alphabet=string.ascii_lowercase):
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    )


def replace_random_words(text, n_replacements, seed):
    """Return the text with ``n_replacements`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_replacements):
        words[index] = generate_text(rng.random(), 1)
    return " ".join(words)


LONG_TEXT = generate_text("long", 60_000)

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\v\f"),
    (None, None),
    (None, generate_text("no id", 70)),
    (4, generate_text("twice", 70)),
    (4, generate_text("twice", 70)),
    (5, generate_text("one id", 70)),
    (5, generate_text("two texts", 70)),
    (6, "İstanbul ΟΔΟΣ Straße 𠮷野家 é \0 it's #1 <b>&"),
    (7, "word"),
    (8, LONG_TEXT),
    (-(2**63), generate_text("no id", 70)),
    (2**63 - 1, "ha " * 500),
]


def documents(spark, rows, parts=3):
    """Write (doc_id, text) rows to ``parts`` Parquet files and read them back as a DataFrame."""
    table_dir = Path(scratch_path(spark, "documents"))
    table_dir.mkdir(parents=True)
    for part in range(parts):
        part_rows = pa.array(
            list(rows)[part::parts],
            pa.struct({"doc_id": pa.int64(), "text": pa.string()}),
        )
        pq.write_table(
            pa.Table.from_struct_array(part_rows), table_dir / f"{part}.parquet"
        )
    return spark.read.schema("doc_id bigint, text string").parquet(str(table_dir))


def with_conflicting_columns(df):
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES))


def with_conflicting_values(rows):
    """Append the values added by :func:`with_conflicting_columns` to each expected row."""
    return [(*row, *CONFLICTING_COLUMN_NAMES) for row in rows]


def read_rows(data_dir, table, *columns):
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def collect_sorted_tuples(df):
    """Collect rows in a deterministic order, converting rows and nested structs to tuples."""

    def to_builtin(value):
        if isinstance(value, tuple):
            return tuple(map(to_builtin, value))
        return list(map(to_builtin, value)) if isinstance(value, list) else value

    return sorted(map(to_builtin, df.collect()), key=repr)


def assert_rows_equal(df, expected):
    assert collect_sorted_tuples(df) == sorted(expected, key=repr)
