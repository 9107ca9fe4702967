import random

import pytest

from skymart.llm.license_templates import TEMPLATES, LicenseTemplate
from skymart.llm.licenses import find_licenses
from skymart.llm.queries import document_licenses
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_native_plan,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, collect_sorted, read_table_rows


def word_trigrams(text):
    words = text.lower().replace(".", "").split()
    return {tuple(words[i : i + 3]) for i in range(len(words) - 2)}


def test_distinguishes_each_template_from_similar_licenses_at_any_offset(spark):
    texts = [
        f"{generate_text(i, i % 17)} {template.text.upper()}\n{generate_text(-i, i % 5)}"
        for i, template in enumerate(TEMPLATES)
    ]
    expected = [
        (i, template.license, template.terms, 1.0)
        for i, template in enumerate(TEMPLATES)
    ]
    assert collect_sorted(find_licenses(documents(spark, texts))) == expected


def test_edited_license_texts_match_brute_force(spark):
    # The license templates are synthetic test data.
    rng = random.Random(7)
    templates = [
        LicenseTemplate(f"L{n}", f"F{n}", "any", generate_text(-n, 3 + 9 * n))
        for n in range(1, 15)
    ]
    texts = []
    for seed in range(100, 400):
        words = rng.choice(templates).text.split()
        for _ in range(rng.randrange(7)):
            position = rng.randrange(len(words))
            words[position : position + rng.randrange(2)] = ["other"] * rng.randrange(3)
        texts.append(
            " ".join(
                [
                    generate_text(seed, seed % 40),
                    *words,
                    generate_text(seed + 500, seed % 9),
                ]
            )
        )
    expected = [
        (doc_id, template.license, "any", coverage)
        for doc_id, text in enumerate(texts)
        for template in templates
        for template_trigrams in [word_trigrams(template.text)]
        if (
            coverage := len(template_trigrams & word_trigrams(text))
            / len(template_trigrams)
        )
        >= 0.8
    ]
    assert 150 < len(expected) < 290
    assert_same_rows(
        find_licenses(documents(spark, texts), templates).collect(), expected
    )


def test_scattered_phrases_do_not_match_a_license(spark):
    text = f"Released under the MIT {generate_text(1, 100)} the MIT License"
    assert find_licenses(documents(spark, [text])).isEmpty()


def test_handles_edge_case_rows_and_templates(spark):
    notice = " All rights reserved."
    rows = [
        *EDGE_CASE_ROWS,
        (None, notice),
        (7, notice),
        (7, notice),
        (8, generate_text(8, 150_000) + notice),
    ]
    licenses_df = find_licenses(
        with_conflicting_columns(make_df(spark, "doc_id long, text string", rows))
    )
    assert collect_sorted(licenses_df, "doc_id", "terms") == [
        (doc_id, "proprietary") for doc_id in (7, 8, None)
    ]
    assert find_licenses(documents(spark, [])).isEmpty()
    assert find_licenses(documents(spark, [notice]), templates=[]).isEmpty()
    with pytest.raises(ValueError, match="3 words"):
        find_licenses(
            documents(spark, []), [LicenseTemplate("X", "X", "any", "too short")]
        )


def test_detects_document_licenses_without_python_udfs(spark, folders, capsys):
    license_by_phrase = {
        "MIT License": "MIT",
        "Apache License": "Apache-2.0",
        "General Public License": "GPL-3.0",
        "CC BY-NC": "CC-BY-NC-4.0",
        "rights reserved": "All-Rights-Reserved",
    }
    docs = read_table_rows(folders["medium"], "documents")
    expected = [
        (doc["doc_id"], license_by_phrase[phrase])
        for doc in docs
        for phrase in license_by_phrase
        if phrase in doc["text"]
    ]
    licenses_df = document_licenses(spark, folders["medium"])
    assert collect_sorted(licenses_df, "doc_id", "license") == sorted(expected)
    assert_native_plan(licenses_df, capsys)
