"""Small synthetic corpora and helpers for testing the text operators."""

import random
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import make_df

# Names that the operators use for their output or intermediate columns.
CONFLICTING_COLUMNS = """
    band base bucket class_id count digest doc draw key label language leaf leaks node part
    personal_data row score secrets span spans start token_ids tokens vector weight words
""".split()


def generate_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    """Generate sentences of synthetic words that are unlikely to overlap across seeds."""
    rng = random.Random(seed)
    syllables = "ba de fi go hu ka le mi no ru".split()

    def generate_word(position: int) -> str:
        word = "".join(
            syllables[int(digit)] for digit in str(rng.randrange(vocab_size))
        )
        return (
            word.title() if position % 12 == 0 else word + "." * (position % 12 == 11)
        )

    return " ".join(map(generate_word, range(num_words)))


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    extra_columns = [
        name for name in (*CONFLICTING_COLUMNS, "a.b") if name not in rows.columns
    ]
    return rows.withColumns(dict.fromkeys(extra_columns, F.lit("extra")))


def documents(spark, texts) -> DataFrame:
    """Build a documents DataFrame from the texts, with sequential doc_ids starting at 0."""
    return make_df(spark, "doc_id long, text string", list(enumerate(texts)))


EDGE_CASE_ROWS = [
    (None, generate_text(1, 30)),
    (None, None),
    (1, None),
    (2, ""),
    (3, " \n\t"),
    (4, "?!"),
    (5, generate_text(2, 40)),
    (5, generate_text(2, 40)),
    (-(2**63), "\ufeff遅延 𝔸\0 é"),
    (2**63 - 1, generate_text(3, 150_000)),
]


def make_edge_case_documents(spark) -> DataFrame:
    """Build documents with nulls, blanks, a duplicate, extreme ids and a million-character text."""
    return with_conflicting_columns(
        make_df(spark, "doc_id long, text string", EDGE_CASE_ROWS)
    )


def assert_native_plan(rows: DataFrame, capsys) -> str:
    rows.explain()
    plan = capsys.readouterr().out
    assert not re.search(
        "Python|Pandas|Arrow|ExistingRDD|CartesianProduct|NestedLoop", plan
    )
    return plan
