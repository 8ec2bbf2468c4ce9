"""Synthetic documents and helpers for testing the corpus operators."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

SYLLABLES = (
    "an ber co den el fa gin hul is jo kam le mor nu op ra sel ti un ver".split()
)
COMMON_WORDS = "the of and to a in is it on with".split()
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "key row node size count root leader position number found score block".split()
)


def prose(seed: int, words: int = 120, syllables: list[str] = SYLLABLES) -> str:
    """Generate deterministic sentences of synthetic words."""
    rng, sentences = random.Random(seed), []
    common_words = COMMON_WORDS if syllables is SYLLABLES else syllables

    def generate_word() -> str:
        rare_word = "".join(rng.choices(syllables, k=rng.randint(1, 3)))
        return rng.choice(common_words) if rng.random() < 0.3 else rare_word

    while words > 0:
        length = min(words, rng.randint(5, 15))
        sentences.append(
            " ".join(generate_word() for _ in range(length)).capitalize() + "."
        )
        words -= length
    return " ".join(sentences)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "Word",
    "12 ?!",
    "Ünï\xa0çødé 柚子 🍞",
    prose(99, 70_000),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Create a DataFrame of ``doc_id``, ``text`` and ``extra_schema``, plus columns with conflicting names."""
    df = create_df(
        spark, f"doc_id bigint, text string{extra_schema and ', '}{extra_schema}", rows
    )
    return df.withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("extra"))
    ).repartition(3)


def reference_connected_components(ids: list, has_edge) -> list:
    """Return the minimum non-null ID in each node's component, with edges given by ``has_edge(i, j)``."""
    component_ids = [None] * len(ids)
    unvisited = set(range(len(ids)))
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            neighbours = [other for other in unvisited if has_edge(node, other)]
            unvisited.difference_update(neighbours)
            component += neighbours
        min_id = min(
            (ids[node] for node in component if ids[node] is not None), default=None
        )
        for node in component:
            component_ids[node] = min_id
    return component_ids
