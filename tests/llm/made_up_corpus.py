"""Synthetic test documents and pure-Python reference helpers for processing them."""

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Names that collide with the operators' own columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "key document spans secrets size taken target shard cell draw n_words n_tokens failure_bits "
    "kept token_ids fingerprint component_id digest is_mark col odd.name"
).split()

_SYLLABLES = "an be cho da el fi gu ha in jo ka lu mé no or pa qui re sü to".split()


def generate_words(seed: int, n_words: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    ]


def apply_word_edits(words: Sequence[str], n_edits: int, seed: int) -> list[str]:
    """Return a copy of ``words`` with random insertions, deletions and substitutions."""
    rng, words = random.Random(seed), list(words)
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = generate_words(
            rng.getrandbits(32), rng.randint(0, 1)
        )
    return words


_SAMPLE_TEXT = " ".join(generate_words(1, 80)) + "."
EDGE_CASE_ROWS = [
    (1, _SAMPLE_TEXT),
    (2, None),
    (3, ""),
    (4, " \t\r\n\x0b\x0c"),
    (5, "one"),
    (6, "ONE"),
    (7, _SAMPLE_TEXT),
    (7, _SAMPLE_TEXT),
    (None, _SAMPLE_TEXT),
    (None, None),
    (-(2**63), "Ünï 😀 中文\u00a0no\u2003break \x00 nul\\ </s> ▁ end"),
    (2**63 - 1, " ".join(generate_words(2, 25_000))),
    (8, "a" * 60_000),
    (9, "la " * 3_000),
    (10, "la\n" * 700),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples."""
    records = [
        dict(
            zip(
                SCHEMA.names, (doc_id, text, None, *(source or [None]), len(text or ""))
            )
        )
        for doc_id, text, *source in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, SCHEMA))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("own").alias(name) for name in CONFLICTING_COLUMNS))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {doc_id: {doc_id} for doc_id in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {doc_id: min(component) for doc_id, component in components.items()}
