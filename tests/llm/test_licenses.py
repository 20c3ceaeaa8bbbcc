"""Tests for license scanning against brute-force template matching, using synthetic texts."""

import random
import re
from itertools import pairwise, permutations

import pytest

from docsink.llm import LicenseScan, Template, jobs, scan_licenses
from docsink.llm.license_templates import TEMPLATES
from tests.helpers import assert_same_rows, get_physical_plan, collect_rows
from tests.llm.texts import make_documents_df, make_numbered_documents, generate_prose


def collect_licenses(docs_df, scan=LicenseScan()):
    return dict(collect_rows(scan_licenses(docs_df, scan).select("doc_id", "licenses")))


def test_detects_every_template_standalone_and_at_every_alignment(spark):
    cases = [
        (
            license,
            f"{generate_prose(n_before, n_before)} {text.upper()}\n{generate_prose(0, n_after)}",
        )
        for license, text in TEMPLATES
        for n_before, n_after in ((0, 0), (30, 0), (31, 9), (32, 9), (33, 9))
    ]
    actual = collect_licenses(
        make_numbered_documents(spark, [text for _, text in cases])
    )
    assert actual == {doc_id: [license] for doc_id, (license, _) in enumerate(cases)}


def test_edited_notices_match_iff_shingle_containment_meets_threshold(spark):
    rng = random.Random(0)
    templates = [
        Template(str(n), generate_prose(n, n).replace(".", "")) for n in (6, 12, 25, 80)
    ]
    texts, expected = [], {}
    for doc_id in range(400):
        license, text = rng.choice(templates)
        edited = text.split()
        for _ in range(rng.randint(1, len(edited) // 6)):
            pos = rng.randrange(len(edited))
            edited[pos : pos + 1] = rng.choice([[], ["other"], ["other", edited[pos]]])
        shingles = set(pairwise(text.split()))
        is_contained = len(shingles.intersection(pairwise(edited))) >= 0.8 * len(
            shingles
        )
        texts.append(
            " ".join(["filler"] * rng.randint(0, 40) + edited + ["filler"] * 5)
        )
        expected[doc_id] = [license] * is_contained
    assert 100 < sum(map(len, expected.values())) < 350
    assert (
        collect_licenses(make_numbered_documents(spark, texts), LicenseScan(templates))
        == expected
    )


def test_matches_under_the_terms_notices_in_full(spark):
    names = {"MIT": "mit", "BSD-3-Clause": "bsd 3 clause", "Apache-2.0": "apache 2 0"}
    cases = [
        (license, 1.0, n_before, f"released under the {terms} of the {name} license")
        for license, name in names.items()
        for terms in ("terms", "terms and conditions")
        for n_before in (0, 30, 31, 32)
    ]
    texts = [
        f"{'filler ' * n_before}{notice}{' filler' * 20}"
        for *_, n_before, notice in cases
    ]
    matches_df = scan_licenses(make_numbered_documents(spark, texts)).selectExpr(
        "doc_id", "inline(matches)"
    )
    assert_same_rows(
        collect_rows(matches_df), [(doc_id, *case) for doc_id, case in enumerate(cases)]
    )


def test_five_word_notice_tolerates_up_to_six_inserted_words(spark):
    texts = [
        f"{'filler ' * 20}Released under the {'other ' * n}the MIT License"
        for n in range(7)
    ]
    assert collect_licenses(make_numbered_documents(spark, texts)) == {
        n: ["MIT"] * (n < 6) for n in range(7)
    }


def test_detects_both_adjacent_notices(spark):
    notices = {
        "MIT": "Released under the MIT License.",
        "ISC": "Licensed under the terms of the ISC License.",
        "CC0-1.0": "Released under CC0 1.0.",
        "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
        "GPL-2.0": "Distributed under the GNU General Public License, version 2.",
        "LGPL-3.0": "Licensed under the GNU Lesser General Public License, version 3.",
        "AGPL-3.0": max(
            (text for license, text in TEMPLATES if license == "AGPL-3.0"), key=len
        ),
    }
    pairs = list(permutations(notices, 2))
    texts = [f"{notices[first]} {notices[second]}" for first, second in pairs]
    assert collect_licenses(make_numbered_documents(spark, texts)) == dict(
        enumerate(map(sorted, pairs))
    )


def test_reports_match_offsets_and_ignores_scattered_words(spark):
    two_notices = (
        f"{generate_prose(1, 20_000)} Licensed under CC BY-NC 4.0. All rights reserved."
    )
    scattered = f"Released under the {generate_prose(2, 50)} the MIT License"
    scanned_df = scan_licenses(make_numbered_documents(spark, [two_notices, scattered]))
    assert sorted(collect_rows(scanned_df.selectExpr("doc_id", "inline(matches)"))) == [
        (0, "CC-BY-NC-4.0", 1.0, 20_000, "licensed under cc by nc 4 0"),
        (0, "all-rights-reserved", 1.0, 20_007, "all rights reserved"),
    ]


def test_edge_case_texts_have_no_license_and_duplicate_ids_are_merged(spark, odd_rows):
    notices = [
        (None, "All rights reserved. " * 300),
        (6, "Released under the MIT License"),
    ] * 2
    expected = {doc_id: [] for doc_id, _ in odd_rows} | {
        None: ["all-rights-reserved"],
        6: ["MIT"],
    }
    assert collect_licenses(make_documents_df(spark, odd_rows + notices)) == expected
    assert collect_licenses(make_documents_df(spark, [])) == {}


@pytest.mark.parametrize(
    "scan", [LicenseScan(), LicenseScan(band_rows=3, max_miss=1e-6)]
)
def test_band_count_bounds_miss_probability(scan):
    assert (1 - 0.5**scan.band_rows) ** scan.bands <= scan.max_miss


def test_rejects_template_shorter_than_three_words(odd_docs):
    with pytest.raises(ValueError, match="three words"):
        scan_licenses(odd_docs, LicenseScan([Template("short", "two words")]))


def test_job_detects_every_license_line_without_python_udfs(spark, corpus, corpus_dir):
    lines = {
        "Apache-2.0": "licensed under the apache license version 2 0",
        "CC-BY-NC-4.0": "licensed under cc by nc 4 0",
        "GPL-3.0": "licensed under the gnu general public license version 3",
        "MIT": "released under the mit license",
        "all-rights-reserved": "all rights reserved",
    }
    expected = [
        (
            doc_id,
            [name for name, line in lines.items() if line in re.sub(r"\W+", " ", text)],
        )
        for doc_id, text in collect_rows(corpus.selectExpr("doc_id", "lower(text)"))
    ]
    scanned_df = jobs.document_licenses(spark, corpus_dir)
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", get_physical_plan(scanned_df)
    )
    assert_same_rows(collect_rows(scanned_df.select("doc_id", "licenses")), expected)
