"""All files, projects and copyright holders in these tests are fictional."""

import math
import random
import re
import textwrap
from collections import Counter
from itertools import pairwise

from feedlake.llm.license_templates import TEMPLATES
from feedlake.llm.licenses import UNIDENTIFIED, scan_licenses
from feedlake.sources.datasets import create_inline_table
from tests.builders import assert_rows, collect_rows
from tests.llm.corpora import with_conflicting_columns, words

FULL_LICENSE_TEXTS = dict(sorted(TEMPLATES, key=lambda template: len(template[1])))
FILLER_TEXT = " ".join(words(random.Random(1), 300))


def create_files_df(spark, rows):
    columns = {"doc_id": "BIGINT", "path": "STRING", "text": "STRING"}
    return with_conflicting_columns(create_inline_table(spark, rows, columns))


def format_as_header_comment(license_text):
    """Format the license as a wrapped, multi-paragraph header comment followed by filler text."""
    lines = textwrap.wrap(license_text, 50)
    paragraphs = [
        "\n".join(lines[start : start + 6]) for start in range(0, len(lines), 6)
    ]
    comment = "\n\n".join(
        ["Copyright 2020 Some Author\nAll rights reserved.", *paragraphs]
    )
    return textwrap.indent(comment, "# ", lambda _: True) + f"\n\n{FILLER_TEXT}"


def test_detects_notices_anywhere_in_file(spark):
    cases = [
        (format_as_header_comment(license_text), spdx_id)
        for spdx_id, license_text in FULL_LICENSE_TEXTS.items()
    ]
    cases += [
        (
            f"{FILLER_TEXT}\n" * 500
            + "This code is released under the MIT license\n"
            + FILLER_TEXT,
            "MIT",
        ),
        ("// SPDX-License-Identifier: GPL-2.0\n" + FILLER_TEXT, "GPL-2.0"),
        ("Licensed under “CC BY‑NC 4.0”", "CC-BY-NC-4.0"),
        (
            "She was released from the hospital under a new name, without her license.",
            None,
        ),
        *[(text, None) for text in (FILLER_TEXT, "", None, "\n\n--\n")],
    ]
    files_df = create_files_df(
        spark, [(n, f"{n}.py", text) for n, (text, _) in enumerate(cases)]
    )
    actual = sorted(
        collect_rows(scan_licenses(files_df), "doc_id", "license", "all_stated")
    )
    assert [row[1] for row in actual] == [spdx_id for _, spdx_id in cases]
    assert all(
        "LicenseRef-all-rights-reserved" in row[2]
        for row in actual[: len(FULL_LICENSE_TEXTS)]
    )


def detect_licenses_in_texts(spark, texts, **options):
    """Return (license, similarity, all_stated) for each text, in input order."""
    files_df = create_files_df(
        spark, [(doc_id, None, text) for doc_id, text in enumerate(texts)]
    )
    rows = scan_licenses(files_df, **options).orderBy("doc_id").collect()
    return [(row.license, row.similarity, row.all_stated) for row in rows]


def test_detects_wrapped_header_without_surrounding_blank_lines(spark):
    texts = [
        f"{FILLER_TEXT}\n{textwrap.fill(text, 78)}\n{FILLER_TEXT}"
        for text in FULL_LICENSE_TEXTS.values()
    ]
    assert detect_licenses_in_texts(spark, texts) == [
        (spdx_id, 1, [spdx_id]) for spdx_id in FULL_LICENSE_TEXTS
    ]


def test_detects_notice_inline_with_other_text(spark):
    texts = [
        f"{FILLER_TEXT} {license_text} {FILLER_TEXT}" for _, license_text in TEMPLATES
    ]
    assert detect_licenses_in_texts(spark, texts) == [
        (spdx_id, 1, [spdx_id]) for spdx_id, _ in TEMPLATES
    ]


def test_detects_edited_and_adjacent_notices_but_ignores_fragments(spark):
    truncated_notice = FULL_LICENSE_TEXTS["GPL-3.0"].partition(" You should have")[0]
    copyright_holders = " ".join(words(random.Random(2), 30))
    dual_notice = "This work is licensed under the MIT License. Licensed under the Apache 2.0 License."
    cases = [
        (truncated_notice, ["GPL-3.0"]),
        (FULL_LICENSE_TEXTS["MIT"].replace("THE AUTHORS", copyright_holders), ["MIT"]),
        (dual_notice, ["Apache-2.0", "MIT"]),
        (
            "Copyright 2020 Some Author, all rights reserved",
            ["LicenseRef-all-rights-reserved"],
        ),
        ("Copyright 2020 Some Author, some rights reserved", []),
        ("This software is distributed under the name of its author.", []),
        ("This project is licensed under the Example License.", []),
    ]
    actual = detect_licenses_in_texts(
        spark, [f"{FILLER_TEXT}. {text} {FILLER_TEXT}" for text, _ in cases]
    )
    assert [row[2] for row in actual] == [expected for _, expected in cases]


def test_detects_notice_regardless_of_paragraph_count(spark):
    unversioned = FULL_LICENSE_TEXTS["LGPL-3.0"].replace("version 3", "this version")
    notices = [
        textwrap.wrap(FULL_LICENSE_TEXTS["BSD-3-Clause"], 78),
        unversioned.split(),
    ]
    texts = [
        f"{FILLER_TEXT}\n\n{sep.join(parts)}\n\n{FILLER_TEXT}"
        for sep in ("\n\n", " ")
        for parts in notices
    ]
    actual = detect_licenses_in_texts(spark, texts)
    assert [row[0] for row in actual] == ["BSD-3-Clause", "LGPL-3.0"] * 2
    assert actual[:2] == actual[2:]


def test_detects_long_template_inside_longer_text(spark):
    rng = random.Random(3)
    license_text = "\n\n".join(" ".join(words(rng, 20)) for _ in range(40))
    text = "\n\n".join([FILLER_TEXT] * 3 + [license_text] + [FILLER_TEXT] * 3)
    assert detect_licenses_in_texts(
        spark, [text], templates=[("own", license_text)]
    ) == [("own", 1, ["own"])]


def test_similarity_matches_tfidf_cosine(spark):
    def count_terms(text):
        tokens = re.findall(r"\w+", text.lower())
        return Counter([*tokens, *pairwise(tokens)])

    def vectorize(text):
        doc_freq = Counter(term for doc in texts for term in count_terms(doc))
        idf = {
            term: 1 + math.log(5 / (1 + doc_freq[term])) for term in count_terms(text)
        }
        weights = {
            term: math.sqrt(count) * idf[term]
            for term, count in count_terms(text).items()
        }
        return Counter(
            {term: w / math.hypot(*weights.values()) for term, w in weights.items()}
        )

    texts = ["use it it freely", "use it", "Use with care", "it"]
    template = "use it freely today"
    files_df = create_files_df(
        spark, [(doc_id, None, text) for doc_id, text in enumerate(texts)]
    )
    result_df = scan_licenses(
        files_df.repartition(3), [("own", template)], min_similarity=0.01
    )
    assert dict(collect_rows(result_df, "doc_id", "similarity")) == {
        doc_id: round(
            sum(w * vectorize(template)[term] for term, w in vectorize(text).items()), 6
        )
        for doc_id, text in enumerate(texts)
    }


def test_files_inherit_from_nearest_license_file(spark, as_on_a_cluster):
    mit = ("MIT", "inherited", "LICENSE")
    isc = ("ISC", "inherited", "a/b/COPYING.txt")
    cases = [
        ("LICENSE", FULL_LICENSE_TEXTS["MIT"], ("MIT", "own", "LICENSE")),
        (
            "a/b/COPYING.txt",
            FULL_LICENSE_TEXTS["ISC"],
            ("ISC", "own", "a/b/COPYING.txt"),
        ),
        ("a/b/LICENSE-old", None, (UNIDENTIFIED, "own", "a/b/LICENSE-old")),
        ("a/b/c/licence.md", FILLER_TEXT, (UNIDENTIFIED, "own", "a/b/c/licence.md")),
        (
            "a/b/c/d/deep.py",
            FILLER_TEXT,
            (UNIDENTIFIED, "inherited", "a/b/c/licence.md"),
        ),
        (
            "a/license.py",
            format_as_header_comment(FULL_LICENSE_TEXTS["MPL-2.0"]),
            ("MPL-2.0", "own", "a/license.py"),
        ),
        *[("a/b/same.py", FILLER_TEXT, isc)] * 2,
        ("/a/./b//x/y.py", None, isc),
        *((path, "", mit) for path in ("top.py", "a/next.py", "a/bb/near.py", "")),
        *((f"hot/{i}.py", "", mit) for i in range(30)),
        (None, FILLER_TEXT, (None, "none", None)),
    ]
    result_df = scan_licenses(
        create_files_df(spark, [(None, path, text) for path, text, _ in cases])
    )
    assert_rows(
        result_df.select("path", "license", "origin", "stated_in"),
        [(path, *expected) for path, _, expected in cases],
    )
