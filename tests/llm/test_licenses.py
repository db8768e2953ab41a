"""Tests for license scanning, checked against brute-force matching of windows to templates."""

import math
import re

import pytest

from ledgerscope.llm.license_templates import TEMPLATES, Template
from ledgerscope.llm.licenses import (
    ROWS_PER_BAND,
    compute_num_bands,
    find_notices,
    scan_licenses,
)
from tests.compare import executed_plan, rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    replace_words,
    with_clashing_columns,
)


def shingles(text: str | None) -> list[tuple]:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return list(zip(words, words[1:], words[2:], strict=False))


def matches_template(text: str | None, template: Template) -> bool:
    text_shingles = shingles(text)
    template_shingles = shingles(template.text)
    stride = 2 ** math.ceil(math.log2(len(template_shingles)))
    windows = (
        text_shingles[start : start + 2 * stride]
        for start in range(0, len(text_shingles), stride)
    )
    return any(
        len(set(template_shingles) & set(window)) / len(set(template_shingles)) >= 0.8
        for window in windows
    )


def test_finds_all_notices_regardless_of_position():
    notices = [template.text.upper() for template in TEMPLATES]
    notices += [replace_words(notice, 1, 1) for notice in notices]
    texts = [
        f"{generate_text(n, 3 * n)} {notice} {generate_text(-n, n % 5)}"
        for n, notice in enumerate(notices)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        generate_text(1, 500),
        f"{generate_text(2, 30_000)} All rights reserved.",
    ]
    expected = {
        (n, template.license)
        for n, text in enumerate(texts)
        for template in TEMPLATES
        if matches_template(text, template)
    }
    assert (
        set(rows_of(find_notices(documents(enumerate(texts))), "doc_id", "license"))
        == expected
    )
    assert {(n, template.license) for n, template in enumerate(TEMPLATES)} < expected


def test_returns_best_matches_and_strictest_terms_per_row():
    gpl_v2_text = "Licensed under the GNU General Public License, version 2."
    mixed_license_text = "Released under the MIT License. Photos: all rights reserved."
    rows = [
        (1, gpl_v2_text),
        (1, gpl_v2_text),
        (2, mixed_license_text),
        (3, None),
        (None, "under CC BY-NC 4.0"),
    ]
    scanned_df = scan_licenses(with_clashing_columns(documents(rows)))
    assert rows_of(scanned_df, "doc_id", "licenses", "terms") == [
        (None, ["CC-BY-NC-4.0"], "restricted"),
        (1, ["GPL-2.0"], "copyleft"),
        (1, ["GPL-2.0"], "copyleft"),
        (2, ["All-Rights-Reserved", "MIT"], "reserved"),
        (3, [], None),
    ]
    assert not re.search(
        "Python|Arrow|Pandas|RDD|Cartesian|NestedLoop", executed_plan(scanned_df)
    )
    assert scan_licenses(documents([])).isEmpty()


def test_uses_minimum_number_of_bands_for_target_recall():
    num_bands = compute_num_bands(0.2, 0.999)
    band_miss_probability = 1 - 0.2**ROWS_PER_BAND
    assert (
        band_miss_probability**num_bands
        <= 0.001
        < band_miss_probability ** (num_bands - 1)
    )


def test_rejects_template_shorter_than_shingle_size():
    with pytest.raises(ValueError, match="3 words"):
        scan_licenses(documents([]), [Template("MIT", "permissive", "MIT License")])


def test_license_matches_do_not_leak_between_documents_with_same_id():
    texts = [TEMPLATES[0].text, generate_text(1, 50)]
    scanned_df = scan_licenses(
        documents([(doc_id, text) for doc_id in (None, 1) for text in texts])
    )
    license_counts_df = scanned_df.selectExpr("doc_id", "size(licenses) AS found")
    assert rows_of(license_counts_df) == [(None, 0), (None, 1), (1, 0), (1, 1)]
