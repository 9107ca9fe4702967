"""Tests for PII detection and redaction. All names, numbers and addresses are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from skymart.llm.boosting import BoostedTrees, sigmoid
from skymart.llm.personal_data import (
    find_personal_data,
    fit_span_model,
    redact_personal_data,
)
from skymart.llm.personal_examples import generate_synthetic_examples
from skymart.llm.queries import personal_data_report
from tests.llm.support import assert_native_plan, documents, make_edge_case_documents
from tests.support import make_df, collect_sorted, read_table_rows


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    reversed_digits = extract_digits(value)[::-1]
    luhn_sum = sum(reversed_digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2]
    )
    return 16 <= len(reversed_digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


@pytest.fixture(scope="module")
def model(spark):
    return fit_span_model(generate_synthetic_examples(spark))


def redact_texts(spark, model, texts):
    return [
        text
        for _, text in collect_sorted(
            redact_personal_data(documents(spark, texts), model)
        )
    ]


def test_base_spans_match_reference_regexes(spark, folders, tmp_path, capsys):
    rng = random.Random(8)
    fragments = [*"a_%@.-+ ()\n𝔸0", "a@b.c", "1.2", ".255", ".256", "0007", "+1 "]
    fragments += ["4111 1111", "11111111"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(3000)]
    texts += ["a@b.c_d@e.f", "4111-1111-1111-1111", "1.2.3.4.5.6.7.8", None]
    texts += [row["text"] for row in read_table_rows(folders["medium"], "documents")]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    report_df = personal_data_report(spark, str(tmp_path))
    rows = report_df.collect()
    assert len(rows) == len(texts)
    for row in rows:
        expected_spans = []
        for pii_type, (pattern, is_valid) in REFERENCE_DETECTORS.items():
            matches = [
                m
                for m in re.finditer(pattern, texts[row.doc_id] or "")
                if is_valid(m[0])
            ]
            expected_spans += [f"{pii_type}:{m.start()}:{m.end()}" for m in matches]
            assert row[f"n_{pii_type}"] == len(matches)
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span in expected_spans
        ] == expected_spans
    assert "Exchange" not in assert_native_plan(report_df, capsys)


def test_redacts_additional_spans_using_format_and_context(spark, model):
    cases = {
        "Write to jo [at] example [dot] org.": "Write to <EMAIL>.",
        "Our desk: (212) 555-0142, all day": "Our desk: <PHONE>, all day",
        "Please call 2125550142 today": "Please call <PHONE> today",
        "+1 (269) 555-3296 4111111111111111 and": "<PHONE> <CARD> and",
        "Paid with 3782 822463 10005.": "Paid with <CARD>.",
        "Their SSN is 219-09-9999.": "Their SSN is <NATIONAL_ID>.",
        "Pay DE89 3704 0044 0532 0130 00 soon": "Pay <IBAN> soon",
        "Sam was born on 14 March 1987.": "Sam was born on <BIRTH_DATE>.",
        "Login from 2001:db8::8a2e:7334 failed": "Login from <IP> failed",
        "Sam lives at 12 Maple Grove Road.": "Sam lives at <ADDRESS>.",
    }
    assert redact_texts(spark, model, cases) == list(cases.values())


def test_hard_negatives_are_not_redacted(spark, model):
    texts = [
        "Your order 2125550142 has shipped",
        "It was published on 14 March 1987.",
        "The war of 1914-1918 ended at 11:00:00.",
        "ISBN 978-0-306-40615-7",
        "The code is available at example.com today",
        "About 125 000 000 people",
        'token = "ab8ca1b4111111111111112c4cbfc"',
    ]
    assert redact_texts(spark, model, texts) == texts


def test_high_precision_and_recall_on_held_out_examples(spark, model):
    def get_covered_offsets(spans):
        return {offset for span in spans for offset in range(span.start, span.end)}

    rows = find_personal_data(
        generate_synthetic_examples(spark, 2000, seed=1), model
    ).collect()
    pairs = [
        (get_covered_offsets(row.spans), get_covered_offsets(row.personal_data))
        for row in rows
    ]
    true_positives = sum(len(labelled & predicted) for labelled, predicted in pairs)
    assert true_positives >= 0.95 * sum(len(labelled) for labelled, _ in pairs)
    assert true_positives >= 0.95 * sum(len(predicted) for _, predicted in pairs)


def test_boosted_trees_learn_feature_interaction_and_spark_scores_match_numpy(spark):
    rng = np.random.default_rng(0)
    features = rng.integers(0, 6, (4000, 3))
    true_probs = np.where((features[:, 0] > 2) & (features[:, 1] > 1), 0.9, 0.2)
    labels = (rng.random(4000) < true_probs).astype(float)
    trees = BoostedTrees.fit(features[:3000], labels[:3000], trees=15)
    trees = trees.calibrated(features[3000:], labels[3000:])
    predicted_probs = sigmoid(trees.logits(features))
    assert np.abs(predicted_probs - true_probs).mean() < 0.05
    features_df = make_df(
        spark, "place int, row array<int>", enumerate(features.tolist())
    )
    spark_scores = collect_sorted(
        features_df.select("place", trees.probability(F.col("row")))
    )
    assert [value for _, value in spark_scores] == pytest.approx(predicted_probs)


def test_redaction_handles_overlapping_spans_and_multibyte_characters(spark, model):
    texts = ["\ufeff𝔸 jo@10.0.0.1\ufeff𝔸 10.0.0.2", "a@b.c"]
    assert redact_texts(spark, model, texts) == [
        "\ufeff𝔸 <EMAIL>\ufeff𝔸 <IP>",
        "<EMAIL>",
    ]


def test_redaction_handles_long_runs_and_many_spans(spark, model):
    runs = [unit * 100_000 for unit in ("7", "7 ", "a", "a.", "1-", "é at ")]
    texts = [*runs, "x@" + "b." * 100_000 + "c", "é jo@example.org " * 20_000]
    assert redact_texts(spark, model, texts) == [
        *runs,
        "<EMAIL>",
        "é <EMAIL> " * 20_000,
    ]


def test_edge_case_rows_are_unchanged(spark, model):
    docs_df = make_edge_case_documents(spark)
    assert collect_sorted(redact_personal_data(docs_df, model)) == collect_sorted(
        docs_df
    )
    detections_df = find_personal_data(docs_df, model)
    assert detections_df.columns == docs_df.columns
    assert [row.personal_data for row in detections_df.collect()] == [
        []
    ] * docs_df.count()
    assert redact_texts(spark, model, []) == []
    with pytest.raises(ValueError, match="too few"):
        fit_span_model(generate_synthetic_examples(spark, 0))
