import random
import textwrap
from itertools import combinations, pairwise

import pytest
from pyspark.sql.functions import col, lit

from epiframe.llm.__main__ import main
from epiframe.llm.license_templates import LICENSE_TEMPLATES
from epiframe.llm.licenses import scan_licenses
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    VOCABULARY,
    apply_random_edits,
    generate_words,
    read_sample_rows,
)
from tests.support.comparison import rows


def test_detects_every_template_in_rewrapped_code_comment(documents):
    cases = [
        (name, template)
        for name, templates in LICENSE_TEMPLATES.items()
        for template in templates
    ]
    comments = (
        textwrap.indent(textwrap.fill(template.upper(), 50), " * ")
        for _, template in cases
    )
    scanned_df = scan_licenses(
        documents(
            enumerate(
                f"some code\n/*\n{comment}\n */ more code" for comment in comments
            )
        )
    )
    assert rows(scanned_df, "doc_id", "license", "dice") == [
        (doc_id, name, 1.0) for doc_id, (name, _) in enumerate(cases)
    ]


def test_matches_include_offsets_and_are_sorted_best_first(documents):
    text = (
        "Ünï © All rights reserved. Bits are released under the MIT licence, see there."
    )
    (row,) = scan_licenses(documents([(1, text)])).collect()
    assert [
        (match.license, text[match.start : match.end]) for match in row.license_matches
    ] == [
        ("MIT", "released under the MIT licence"),
        ("LicenseRef-All-Rights-Reserved", "All rights reserved"),
    ]


def test_matches_edited_license_but_not_generic_license_mentions(documents):
    edited_mit = LICENSE_TEMPLATES["MIT"][0].replace(
        "the authors or\ncopyright holders", "Example Ltd"
    )
    texts = [
        edited_mit,
        "Released under the Foo License.",
        "Licensed under the terms that all rights need.",
    ]
    actual = rows(
        scan_licenses(documents(enumerate(texts))), "doc_id", "license", "dice"
    )
    assert actual == [
        (0, "MIT", pytest.approx(0.97, abs=0.02)),
        (1, None, None),
        (2, None, None),
    ]


@pytest.mark.parametrize("threshold", [0.6, 0.8])
def test_pruning_has_no_false_negatives(documents, threshold):
    rng = random.Random(1)
    templates = [rng.sample(VOCABULARY, size) for size in (4, 11, 20)]
    texts = [
        generate_words(rng, 4)
        + apply_random_edits(rng, rng.choice(templates), rng.randrange(9))
        for _ in range(200)
    ]

    def has_matching_passage(words: list[str]) -> bool:
        passage_bigrams = [
            set(pairwise(words[start:end]))
            for start, end in combinations(range(len(words) + 1), 2)
        ]
        template_bigrams = [set(pairwise(template)) for template in templates]
        return any(
            2 * len(left & right) / (len(left) + len(right)) >= threshold
            for left in passage_bigrams
            for right in template_bigrams
        )

    templates_by_name = {
        str(len(template)): [" ".join(template)] for template in templates
    }
    scanned_df = scan_licenses(
        documents(enumerate(map(" ".join, texts))), templates_by_name, threshold
    )
    expected = list(enumerate(map(has_matching_passage, texts)))
    assert rows(scanned_df.select("doc_id", col("license").isNotNull())) == expected
    assert 20 < sum(has_match for _, has_match in expected) < 190


def test_cli_flags_only_sample_documents_with_license_notices(
    spark, sample_dir, output
):
    main(["license_scan", "--data", sample_dir, "--output", output])
    records = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    expected = sorted(
        (doc_id,)
        for doc_id, text in records
        if "icense" in text or "rights reserved" in text
    )
    matched_df = spark.read.parquet(f"{output}/license_scan").dropna(subset="license")
    assert expected and rows(matched_df, "doc_id") == expected


def test_scans_edge_case_rows_independently(documents):
    records = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(20, "x " * 600_000 + "all rights reserved")] * 2,
        (None, "All rights reserved"),
    ]
    scanned_df = scan_licenses(documents(records).withColumn("license", lit(1)))
    assert rows(scanned_df, "doc_id", "dice") == [
        (doc_id, None if doc_id in range(20) else 1.0) for doc_id, _ in records
    ]
    assert scan_licenses(documents([])).collect() == []
    assert rows(
        scan_licenses(documents([(1, "a b")]), {"short": ["a"]}), "license"
    ) == [(None,)]
