"""Small test corpora. All texts are synthetic."""

import random
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit

from tests.support import read_input
from wardwatch.runtime import create_literal_df

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "order_id",
    "text_hash",
    "key",
    "size",
    "kept",
    "spans",
    "pos",
    "_salt",
    "a.b",
)

Doc = tuple[int | None, str | None]


def generate_text(seed: int, num_words: int) -> str:
    """Generate synthetic text in which about a third of the words are stop words."""
    rng = random.Random(seed)
    syllables = (
        "an",
        "ber",
        "cé",
        "do",
        "el",
        "fi",
        "gü",
        "ho",
        "in",
        "ka",
        "lu",
        "mo",
        "ne",
    )

    def generate_word() -> str:
        if rng.random() < 1 / 3:
            return rng.choice(("the", "of", "and", "to"))
        return "".join(rng.choices(syllables, k=rng.randint(1, 3)))

    return " ".join(generate_word() for _ in range(num_words))


def edge_case_docs() -> list[Doc]:
    """Return docs covering nulls, blanks, duplicate rows and IDs, extreme IDs, Unicode and long texts."""
    duplicate_text = f"{generate_text(901, 40)}\n{generate_text(902, 40)}"
    long_text = generate_text(903, 40_000)
    return [
        (-(2**63), generate_text(900, 30)),
        (9001, None),
        (9002, ""),
        (9003, " \n\t\r\n"),
        (9004, duplicate_text),
        (9004, duplicate_text),
        (9004, generate_text(904, 50)),
        (None, duplicate_text),
        (None, generate_text(905, 50)),
        (None, None),
        (9005, "x"),
        (9006, "\x00😀 日本語 text " * 20),
        (9007, long_text),
        (9008, f"Q{long_text[1:-1]}Q"),
        (9009, "a" * 30_000),
        (2**62, "a" * 70),
    ]


def sample_docs(data_dir: str) -> list[Doc]:
    """Return the documents in `data_dir`, followed by the edge-case documents."""
    return [
        (row["doc_id"], row["text"]) for row in read_input(data_dir, "documents")
    ] + edge_case_docs()


def make_corpus(spark: SparkSession, docs: Iterable[Doc]) -> DataFrame:
    """Create a documents DataFrame with null `lang` and `source`, plus `CONFLICTING_COLUMNS`."""
    extra_columns = {name: lit(None).cast("string") for name in ("lang", "source")}
    extra_columns |= {
        "n_chars": length("text").cast("long"),
        **dict.fromkeys(CONFLICTING_COLUMNS, lit("x")),
    }
    return create_literal_df(spark, docs, "doc_id long, text string").withColumns(
        extra_columns
    )


def labels(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame of quality and toxicity labels."""
    return create_literal_df(spark, rows, "doc_id long, quality int, toxic int")


def rank(doc_id: int | None) -> float:
    """Return the sort key for a document ID, with nulls last."""
    return float("inf") if doc_id is None else doc_id


def tally(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each distinct row over `columns` (all columns by default)."""
    return Counter(map(tuple, df.select(*columns or "*").collect()))
