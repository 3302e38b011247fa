"""Tests for licence detection. All files and copyright holders are fictitious."""

import random
import textwrap

import pytest
from pyspark.sql.functions import col

from milepost.llm.corpus import load_documents
from milepost.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    TEMPLATES,
    UNKNOWN_LICENSE,
)
from milepost.llm.licenses import TemplateMatcher, scan_licenses
from tests.llm.corpora import random_text, read_table_rows, with_clashing_columns
from tests.support import assert_rows_equal

NOTICES = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "All rights reserved.": ALL_RIGHTS_RESERVED,
}
MIT, APACHE, GPL, *_ = NOTICES
MATCHER = TemplateMatcher(TEMPLATES, min_similarity=0.5)


def make_files_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id bigint, path string, text string")


@pytest.mark.parametrize("width", [70, 80, 96])
def test_matches_every_template_in_wrapped_comment(width):
    for name, template in TEMPLATES:
        comment = textwrap.indent(textwrap.fill(template, width), "# ")
        text = f"# Copyright 2001 Example Ltd. All rights reserved.\n#\n{comment}\n\nimport os\n"
        assert MATCHER.best_match(text)[0] == name, template


@pytest.mark.parametrize(
    "text",
    [
        "",
        "She lost her driving licence under the new law.",
        "Human rights are for all of us.",
    ],
)
def test_prose_matches_no_license(text):
    assert MATCHER.best_match(text) == (None, None)


@pytest.mark.parametrize(
    ("notice", "expected"),
    [
        ("Licensed under the Eclipse Public License 2.0", "EPL-2.0"),
        ("GNU GENERAL PUBLIC LICENSE\nVersion 1, February 1989", "GPL-1.0"),
        ("GNU Free Documentation License\nVersion 1.3, 3 November 2008", "GFDL-1.3"),
        ("Licensed under GPLv3", "GPL-3.0"),
        ("SPDX-License-Identifier: GPL-2.0-or-later", "GPL-2.0"),
        ("Licensed under the Apache License.", "Apache-2.0"),
        ("Licensed under the Apache License, Version 1.1", UNKNOWN_LICENSE),
        ("Licensed under CC BY-NC 3.0.", UNKNOWN_LICENSE),
        (
            "All rights reserved.\nLicensed under the Example Public License 2.0",
            UNKNOWN_LICENSE,
        ),
        ("SPDX-License-Identifier: Example-1.1", UNKNOWN_LICENSE),
        (f"SPDX-License-Identifier:\n{MIT}", "MIT"),
    ],
)
def test_distinguishes_similarly_worded_licenses(notice, expected):
    assert MATCHER.best_match(notice)[0] == expected


def test_file_with_unknown_license_does_not_inherit(spark):
    files_df = make_files_df(
        spark, [(1, "LICENSE", MIT), (2, "a.py", "SPDX-License-Identifier: Example")]
    )
    result = scan_licenses(files_df).select("doc_id", "license", "origin")
    assert_rows_equal(result, [(1, "MIT", "own"), (2, UNKNOWN_LICENSE, "own")])


def test_finds_notice_inside_long_line():
    assert (
        MATCHER.best_match(f"{random_text(1, 500)}. {GPL} {random_text(2, 500)}")[0]
        == "GPL-3.0"
    )


def test_matches_whole_license_file_against_custom_template(spark):
    terms = "Do what you like with this.\nJust buy the author a lemonade if you meet."
    files_df = make_files_df(
        spark, [(1, "LICENSE", terms.upper()), (2, "a.py", "pass")]
    )
    result = scan_licenses(files_df, [*TEMPLATES, ("Lemonade", terms)])
    assert_rows_equal(result.select("license", "similarity"), [("Lemonade", 1.0)] * 2)


def test_finds_notices_in_sample_corpus(spark, large_sample_dir):
    expected = [
        (
            row["doc_id"],
            next(
                (name for notice, name in NOTICES.items() if notice in row["text"]),
                None,
            ),
        )
        for row in read_table_rows(large_sample_dir)
    ]
    files_df = load_documents(spark, large_sample_dir).withColumn("path", col("doc_id"))
    assert_rows_equal(scan_licenses(files_df).select("doc_id", "license"), expected)


def test_inherits_from_nearest_license_file(spark):
    cases = [
        ("LICENSE", MIT, "MIT", "LICENSE", "own"),
        ("a.py", None, "MIT", "LICENSE", "inherited"),
        ("lib/COPYING.txt", GPL, "GPL-3.0", "lib/COPYING.txt", "own"),
        ("/lib//deep/er/b.py", "", "GPL-3.0", "lib/COPYING.txt", "inherited"),
        (
            "lib/c.py",
            f"{random_text(1, 300_000)}\n{APACHE}",
            "Apache-2.0",
            "lib/c.py",
            "own",
        ),
        ("library/license.py", "pass", "MIT", "LICENSE", "inherited"),
        ("odd/LICENCE", "Ask us first.", "NOASSERTION", "odd/LICENCE", "own"),
        ("odd/d.py", "pass", "NOASSERTION", "odd/LICENCE", "inherited"),
        ("two/LICENSE-B", APACHE, "Apache-2.0", "two/LICENSE-B", "own"),
        ("two/LICENSE-A", APACHE, "Apache-2.0", "two/LICENSE-A", "own"),
        ("two/e.py", "pass", "Apache-2.0", "two/LICENSE-A", "inherited"),
        ("two/e.py", "pass", "Apache-2.0", "two/LICENSE-A", "inherited"),
        ("", "pass", "MIT", "LICENSE", "inherited"),
        (None, "pass", None, None, "none"),
        (None, MIT, "MIT", None, "own"),
    ]
    files_df = with_clashing_columns(
        make_files_df(spark, ((None, *case[:2]) for case in cases))
    )
    result = scan_licenses(files_df).select("path", "license", "license_path", "origin")
    assert_rows_equal(result, [(path, *expected) for path, _, *expected in cases])


def test_random_directory_tree_matches_ancestor_lookup(spark):
    rng = random.Random(1)
    folders = [tuple(rng.choices("abc", k=rng.randrange(1, 6))) for _ in range(2000)]
    notice_by_folder = {folder: rng.choice(list(NOTICES)) for folder in folders[:25]}
    rows = [
        (-1, "/".join([*folder, "LICENSE"]), notice)
        for folder, notice in notice_by_folder.items()
    ]
    rows += [
        (i, "/".join([*folder, f"{i}.c"]), "int x;") for i, folder in enumerate(folders)
    ]

    def find_license(folder):
        return (
            NOTICES[notice_by_folder[folder]]
            if folder in notice_by_folder
            else folder and find_license(folder[:-1])
        )

    result = (
        scan_licenses(make_files_df(spark, rows))
        .filter("doc_id >= 0")
        .select("doc_id", "license")
    )
    assert_rows_equal(
        result, [(i, find_license(folder) or None) for i, folder in enumerate(folders)]
    )


def test_empty_table(spark):
    assert_rows_equal(scan_licenses(make_files_df(spark, [])), [])
