"""Helpers for small synthetic corpora, and a graph search shared by reference implementations."""

import random
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id long, text string"

# Column names that the operators use internally, plus one that requires quoting.
CLASHING_NAMES = (
    *(
        "id",
        "node",
        "size",
        "row",
        "key",
        "order",
        "offset",
        "range",
        "line",
        "tokens",
        "score",
    ),
    *(
        "hash",
        "name",
        "match",
        "message",
        "words",
        "document",
        "component_id",
        "identity",
        "a.b",
    ),
)


def table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    """Add the `CLASHING_NAMES` columns to test an operator for column name collisions."""
    return rows.select("*", *[F.lit("theirs").alias(name) for name in CLASHING_NAMES])


def random_words(
    rng: random.Random, count: int, syllables: str = "ka lo mi ne ru sa ti vo"
) -> list[str]:
    """Generate random words from syllables. Shorter words repeat more often."""
    syllable_list = syllables.split()
    return [
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(count)
    ]


def apply_random_edits(
    rng: random.Random, words: Sequence[str], num_edits: int
) -> list[str]:
    """Return a copy of `words` with random insertions, deletions and substitutions."""
    words = list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(words) + 1)
        words[index : index + rng.randint(0, 1)] = random_words(rng, rng.randint(0, 1))
    return words


def brute_force_components(
    items: dict, has_edge: Callable
) -> dict[int, tuple[int, int]]:
    """Map each node ID to its degree and the smallest ID in its connected component."""
    neighbours = {node: set() for node in items}
    for a, b in combinations(items, 2):
        if has_edge(items[a], items[b]):
            neighbours[a].add(b)
            neighbours[b].add(a)
    roots = {}
    for root in sorted(items):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = root
                stack += neighbours[node]
    return {node: (len(neighbours[node]), roots[node]) for node in items}


def get_python_plan_nodes(rows: DataFrame) -> list[str]:
    """Return the physical plan nodes that execute Python code."""
    plan = rows._jdf.queryExecution().executedPlan().toString()
    return [
        node
        for node in plan.splitlines()
        if any(keyword in node for keyword in ("Python", "Arrow"))
    ]
