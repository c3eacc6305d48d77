"""Small test corpora. All words, names and text corruptions are synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu za".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "12 34.5 !!",
    "\0 nul\x1c\x85no\xa0break ",
    "Ünïcödé ß İ 中文 \U0001f393 é",
    "<|endoftext|> it's  they'll\r\n\r\n  x ",
]


def words(
    rng: Random, num_words: int, syllables: Sequence[str] = SYLLABLES
) -> list[str]:
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def prose(rng: Random, num_words: int, syllables: Sequence[str] = SYLLABLES) -> str:
    """Generate ``num_words`` words of text, with random sentence and line lengths."""
    separators = rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 4, 1], k=num_words - 1)
    return "".join(
        word + sep
        for word, sep in zip(words(rng, num_words, syllables), [*separators, "."])
    )


def mutate_text(rng: Random, text: str, num_edits: int) -> str:
    """Return the text with ``num_edits`` random words replaced, deleted or duplicated."""
    tokens = text.split(" ")
    for i in sorted(rng.sample(range(len(tokens)), num_edits), reverse=True):
        tokens[i : i + 1] = rng.choice(
            [[f"typo{rng.randrange(9)}"], [], [tokens[i]] * 2]
        )
    return " ".join(tokens)


def make_documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a multi-partition DataFrame of ``doc_id`` and ``text``, with input index ``n``."""
    indexed_rows = ((n, *row) for n, row in enumerate(rows))
    return make_df(
        spark, "n int, doc_id bigint, text string", indexed_rows
    ).repartition(3)


def make_numbered_documents(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    return make_documents(spark, enumerate(texts))


def collect_in_order(df: DataFrame, *cols: str) -> list:
    """Collect the columns ordered by ``n``, as scalars for one column or tuples for several."""
    rows = sorted(df.select("n", *cols).collect(), key=lambda row: row[0])
    return [row[1] if len(cols) == 1 else row[1:] for row in rows]


def with_passthrough_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Add literal columns whose values are their own column names."""
    return df.withColumns({name: lit(name) for name in names})
