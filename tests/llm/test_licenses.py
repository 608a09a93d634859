"""Tests for license detection. The copyright holders are fictional."""

import textwrap

from pyspark.sql import functions as F

from fieldmeter.llm import queries
from fieldmeter.llm.license_catalog import ALL_RIGHTS_RESERVED, FULL_TEXTS
from fieldmeter.llm.licenses import (
    canonical_digest,
    default_catalog,
    read_catalog,
    scan_licenses,
)
from fieldmeter.workspace import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    split_ascii_words,
    make_documents_df,
    generate_text,
    table_rows,
    with_clashing_columns,
)
from tests.support import to_multiset, physical_plan

LICENSE_TEXTS = {license_id: text for license_id, _, text in FULL_TEXTS}


def scan_texts(spark, texts, catalog_df=None):
    result_df = scan_licenses(
        make_documents_df(spark, enumerate(texts)), catalog_df or default_catalog(spark)
    )
    return [(row.scope, row.license_ids) for row in sorted(result_df.collect())]


def test_detects_license_despite_formatting_and_spelling_variants(spark):
    mit = LICENSE_TEXTS["MIT"]
    bsd = LICENSE_TEXTS["BSD-3-Clause"]
    variants = [
        f"The MIT Licence (MIT)\r\n\r\nCopyright (c) 2019-2024 Ada Quill\r\n© Quill & Sons\r\n\r\n{mit.upper()}",
        "/*\n * Copyright 2020 Quill Ltd.\n"
        + textwrap.indent(textwrap.fill(mit, 31), " * ")
        + "\n */",
        mit.replace('"', "“")
        .replace("sublicense", "sub-licence")
        .replace(" and ", " & ")
        .replace("HOLDERS", "owners"),
        "Copyright [year] [name]. All rights reserved.\n"
        + bsd.replace("1. ", "* ").replace("2. ", "(b) ").replace("3. ", "iii) "),
    ]
    assert scan_texts(spark, variants) == [("text", ["MIT"])] * 3 + [
        ("text", ["BSD-3-Clause"])
    ]


def test_copyright_year_is_optional_at_paragraph_start(spark):
    mit = LICENSE_TEXTS["MIT"]
    variants = [
        f"Copyright Andrea Quill and contributors. All rights reserved.\n{mit}",
        f"MIT License\r\n\r\nCopyright The Quill Authors\r\n\r\n{mit}",
        textwrap.indent(
            f"MIT License\n\nCopyright: Quill Ltd.\n\n{mit}", "# ", lambda line: True
        ),
        mit.replace("COPYRIGHT", "\n\nCOPYRIGHT").replace("copyright", "\n\ncopyright"),
    ]
    assert scan_texts(spark, variants) == [("text", ["MIT"])] * 4


def test_spdx_tags_distinguish_only_and_or_later_versions(spark):
    tags = {
        "MIT": "MIT",
        "GPL-2.0": "GPL-2.0-only",
        "GPL-2.0+": "GPL-2.0-or-later",
        "LGPL-2.1-only": "LGPL-2.1-only",
    }
    texts = [f"/* SPDX-License-Identifier: {tag} */\nint main;" for tag in tags]
    assert scan_texts(spark, texts) == [
        ("line", [license_id]) for license_id in tags.values()
    ]
    assert scan_texts(spark, ["Licensed under GPLv3+."]) == [
        ("text", ["GPL-3.0-or-later"])
    ]


def test_changed_added_or_missing_words_prevent_match(spark):
    mit = LICENSE_TEXTS["MIT"]
    modified_texts = [
        mit.replace("without restriction", "with restriction"),
        mit + " Use it for good.",
        mit[:-20],
    ]
    modified_texts += [
        "Not released under the MIT License.",
        "Licensed under the Apache License, Version 2.1.",
    ]
    assert scan_texts(spark, modified_texts) == [(None, [])] * 5


def test_matches_whole_paragraphs_and_lines(spark):
    header = textwrap.indent(LICENSE_TEXTS["Apache-2.0"], "# ")
    texts = [
        f"{header}\n\nimport os",
        f"{generate_text(30_000, seed=1)}\nLicensed under GPL v3\nreleased under CC-BY-SA 4.0!",
    ]
    assert scan_texts(spark, texts) == [
        ("paragraph", ["Apache-2.0"]),
        ("line", ["CC-BY-SA-4.0", "GPL-3.0-only"]),
    ]


def test_default_catalog_has_no_digest_collisions(spark):
    by_digest = default_catalog(spark).groupBy(canonical_digest(F.col("text")))
    license_counts_df = by_digest.agg(F.count_distinct("license_id").alias("n"))
    assert license_counts_df.filter("n > 1").isEmpty()


def test_custom_catalog(spark, tmp_path, as_if_large):
    (tmp_path / "Own-1.0.txt").write_text("Do as you like,\nwhilst being kind.")
    invalid_df = create_local_df(
        spark,
        [(None, "a"), ("Blank", "..."), ("Null", None)],
        "license_id string, text string",
    )
    catalog_df = read_catalog(spark, str(tmp_path)).union(invalid_df)
    actual = scan_texts(spark, ["do as you like while being kind", "a", ""], catalog_df)
    assert actual == [("text", ["Own-1.0"]), (None, []), (None, [])]


def test_edge_case_rows_and_empty_input(spark):
    result_df = scan_licenses(
        with_clashing_columns(make_documents_df(spark, EDGE_CASE_ROWS)),
        default_catalog(spark),
    )
    expected = [
        (doc_id, not split_ascii_words(text), 0) for doc_id, text in set(EDGE_CASE_ROWS)
    ]
    assert to_multiset(
        result_df.select("doc_id", F.isnull("canonical_sha256"), F.size("license_ids"))
    ) == to_multiset(expected)
    assert scan_texts(spark, []) == []


def test_query_detects_all_notices_without_python_udfs(spark, larger_data_dir):
    notices = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
        "All rights reserved.": ALL_RIGHTS_RESERVED,
        "Released under the MIT License.": "MIT",
    }
    expected = [
        (
            doc_id,
            ",".join(
                license_id
                for notice, license_id in notices.items()
                if notice in text.split("\n")
            )
            or None,
        )
        for doc_id, text in table_rows(larger_data_dir, "documents")
    ]
    result_df = queries.document_licenses(spark, larger_data_dir)
    assert to_multiset(result_df.select("doc_id", "license_ids")) == to_multiset(
        expected
    )
    assert not any(
        node in physical_plan(result_df) for node in ("Python", "Arrow", "RDD")
    )
