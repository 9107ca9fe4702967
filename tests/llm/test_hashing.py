import regex
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skymart.llm.batches import map_values
from skymart.llm.expressions import exclusive_scan, sanitise_text
from skymart.llm.hashing import Words
from tests.support import make_df


@given(st.lists(st.text("aAbé9遅 ,\n\0𝔸", max_size=12), max_size=4))
def test_words_are_alphanumeric_runs_hashed_case_insensitively(texts):
    expected = [
        (text_index, *match.span(), match[0].lower())
        for text_index, text in enumerate(texts)
        for match in regex.finditer("遅|[aAbé9𝔸]+", text)
    ]
    words = Words.of(texts)
    spans = list(zip(words.owners, words.starts, words.ends, strict=True))
    assert spans == [word[:3] for word in expected]
    lowercase_words = [word[3] for word in expected]
    assert len(set(zip(words.hashes, lowercase_words, strict=True))) == len(
        set(lowercase_words)
    )
    assert len(set(words.hashes)) == len(set(lowercase_words))


def test_ngrams_are_order_sensitive_and_do_not_cross_texts():
    hashes, start_indices = Words.of(["a b a", "", "b", "A, b"]).grams(2)
    assert start_indices.tolist() == [0, 1, 4]
    assert hashes[0] == hashes[2] != hashes[1]


def test_exclusive_scan_accumulates_across_blocks(spark):
    df = make_df(
        spark, "values array<int>", [([1] * size,) for size in (0, 1, 128, 129, 1000)]
    )
    prefix_sums_df = df.select(
        F.size("values"), exclusive_scan(F.col("values"), lambda acc, x: acc + x)
    )
    assert all(sums == list(range(size)) for size, sums in prefix_sums_df.collect())


def test_invalid_utf8_reaches_python_as_replacement_characters(spark):
    # The invalid byte sequence is synthetic test data.
    df = make_df(spark, "raw binary", [(b"a\xffb",)]).selectExpr("string(raw) AS text")
    assert (
        df.select(map_values(sanitise_text("text"), str.upper, "string")).first()[0]
        == "A\ufffdB"
    )
