"""Small test corpora and reference implementations of the operators."""

import re
from collections.abc import Iterable, Sequence
from functools import cache
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import tiktoken
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from bazaargraph.llm.byte_bpe import read_ranks
from bazaargraph.llm.corpus import tokenizer_file
from bazaargraph.llm.pretokens import BYTE_LEVEL_PATTERN
from bazaargraph.llm.queries import RANKS_FILENAME, TOKENIZER_FILENAME

# Column names that the operators use internally, plus two that need quoting.
CONFLICTING_COLUMNS = (
    "key _key __KEY copy copies index words ids at seed found fingerprint score weight point group"
    " part state turns host path rule verdict digest row low step _salt slice a.b `"
).split()

# Synthetic fragments that cover edge cases in word splitting and tokenization.
_FRAGMENTS = (
    *(
        "the",
        "The",
        "tion",
        "naïve",
        "ß",
        "İ",
        "日本語",
        "😀",
        "e\u0301",
        "\U000323b0",
        "\u088f",
    ),
    *(
        " ",
        " ",
        "  ",
        "\n",
        "\r\n",
        "\t",
        "\x0b",
        "\x1c",
        "\x85",
        "\xa0",
        "\u2003",
        "\x00",
    ),
    *(
        "'s",
        "'ll",
        "'",
        "re",
        "'T",
        ",",
        ".",
        "!",
        "...",
        "7",
        "2024",
        "²",
        "<|endoftext|>",
        "<|",
    ),
)


def make_edge_case_texts(count: int, longest: int = 60) -> list[str]:
    """Generate random strings from the edge-case fragments."""
    rng = Random(count)
    return [
        "".join(rng.choices(_FRAGMENTS, k=rng.randrange(longest))) for _ in range(count)
    ]


def make_text(seed: object, n_words: int) -> str:
    """Generate synthetic text whose word sequences are specific to the seed."""
    rng = Random(str(seed))
    syllables = [consonant + vowel for consonant in "bdfgklmnp" for vowel in "aeiou"]
    return " ".join("".join(rng.choices(syllables, k=2)) for _ in range(n_words))


EDGE_CASE_DOCUMENTS = [
    (5, None),
    (3, ""),
    (4, " \n\t"),
    (None, make_text("no id", 30)),
    (None, None),
    (-2, make_text("repeated row", 40)),
    (-2, make_text("repeated row", 40)),
    (7, make_text("shared id", 25)),
    (7, make_text("shared id again", 25)),
    (8, make_text("very long", 40_000)),
    (2**62, "x" * 40_000),
]


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a multi-partition DataFrame from the given rows."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, arrow_schema)
    ).repartition(3)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names are likely to collide with the operators' internal columns."""
    return df.select("*", *[F.lit(name).alias(name) for name in CONFLICTING_COLUMNS])


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a ``(doc_id, text)`` DataFrame with extra conflicting columns."""
    return add_conflicting_columns(table(spark, rows, "doc_id long, text string"))


def read_stored_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table as row tuples."""
    arrow_table = pq.read_table(Path(data_dir) / f"{name}.parquet")
    return list(zip(*(arrow_table[column].to_pylist() for column in columns)))


def run_table_sql(data_dir: str, name: str, statement: str) -> pa.Table:
    """Run a DuckDB statement against one Parquet table and return the result."""
    with duckdb.connect() as connection:
        connection.register(name, pq.read_table(Path(data_dir) / f"{name}.parquet"))
        return pa.table(connection.sql(statement))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file(name))


def reference_token_ids(text: str | None, name: str = TOKENIZER_FILENAME) -> list[int]:
    """Encode the full text with ``tokenizers`` and return its token ids."""
    return _tokenizer(name).encode(text or "", add_special_tokens=False).ids


@cache
def rank_encoding(
    name: str = RANKS_FILENAME, pattern: str = BYTE_LEVEL_PATTERN
) -> tiktoken.Encoding:
    """Build a reference ``tiktoken`` encoding from a ranks file."""
    ranks = read_ranks(tokenizer_file(name))
    return tiktoken.Encoding(
        name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def reference_simhash(text: str | None) -> int:
    """Compute a text's SimHash fingerprint bit by bit, as an unsigned integer."""
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
