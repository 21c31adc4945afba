"""Test licence detection. All copyright holders are fictional."""

import textwrap

from navmill.llm import licence_texts, licences, queries
from navmill.llm.licence_texts import KnownText
from tests import builders as b
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    read_rows,
)

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"


def test_matches_normalized_licence_text_and_ignores_mentions(spark):
    mit = licence_texts.MIT
    reformatted_mit = textwrap.fill(
        mit.replace("sublicense", "sub-licence").replace(" and ", " & "), 40
    )
    comment_block = textwrap.indent(
        f"© 2020 Oak Ltd. All rights reserved.\n{reformatted_mit.upper()}", " * "
    )
    cases = {
        f"MIT License\r\n\r\nCopyright (c) 2019 Elm\r\n\r\n{mit}": (
            "MIT",
            ["MIT"],
            "permissive",
        ),
        comment_block: ("MIT", ["MIT"], "permissive"),
        f"{comment_block}\n\nint main() {{}}": (None, ["MIT"], "permissive"),
        mit.replace("free of charge", "for a fee"): (None, [], "unknown"),
        "This is not released under the MIT License.": (None, [], "unknown"),
        "Copyright 2021 Ash. All rights reserved.": (
            ALL_RIGHTS_RESERVED,
            [ALL_RIGHTS_RESERVED],
            "proprietary",
        ),
        "// SPDX-License-Identifier: GPL-3.0\nLicenced under CC BY-NC 4.0": (
            None,
            ["CC-BY-NC-4.0", "GPL-3.0"],
            "restricted",
        ),
        f"{LONG_TEXT}\nDistributed under the Apache License, Version 2.0.": (
            None,
            ["Apache-2.0"],
            "permissive",
        ),
    }
    result_df = licences.scan_licences(create_documents_df(spark, enumerate(cases)))
    assert [row[2:] for row in b.collect_sorted_tuples(result_df)] == list(
        cases.values()
    )


def test_detects_licences_in_common_project_formats(spark):
    text_by_licence = {
        entry.licence: entry.text for entry in licence_texts.standard_catalogue()
    }
    mit = licence_texts.MIT
    bsd = text_by_licence["BSD-3-Clause"].partition("\n")[2]
    bsd_with_holder = bsd.replace("the copyright holder", "Oak Ltd.").replace(
        "THE COPYRIGHT HOLDER", "OAK"
    )
    header = textwrap.indent(
        f"Copyright 2020 Oak Ltd.\n\n{bsd_with_holder}", "# ", lambda line: True
    )
    first_paragraph, *other_paragraphs = mit.split("\n\n")
    cases = {
        f"The MIT License (MIT)\n\nCopyright (c) 2019 Elm\n\n{mit}": ("MIT", ["MIT"]),
        f"Read me\n\n\n{mit}\n\nThanks to all.": (None, ["MIT"]),
        bsd_with_holder: ("BSD-3-Clause", ["BSD-3-Clause"]),
        f"{header}\n\nimport os\n\n{mit}": (None, ["BSD-3-Clause", "MIT"]),
        "\n\n".join([first_paragraph, "It must not be sold.", *other_paragraphs]): (
            None,
            [],
        ),
        "/* SPDX-License-Identifier: GPL-2.0-or-later */\nint x;": (None, ["GPL-2.0"]),
        "# SPDX-License-Identifier: AGPL-3.0-only\nx = 1": (None, ["AGPL-3.0"]),
    }
    result_df = licences.scan_licences(create_documents_df(spark, enumerate(cases)))
    assert [row[2:4] for row in b.collect_sorted_tuples(result_df)] == list(
        cases.values()
    )


def test_custom_catalogue_returns_one_result_per_edge_case_row(spark):
    catalogue = [
        KnownText("Own", "restricted", "É: ONE"),
        KnownText("Blank", "copyleft", "..."),
    ]
    result_df = licences.scan_licences(
        create_documents_df(spark, EDGE_CASE_ROWS), catalogue
    )
    assert sort_rows(result_df.select("doc_id", "licences").collect()) == sort_rows(
        (doc_id, ["Own"] * (doc_id == 7)) for doc_id, _ in EDGE_CASE_ROWS
    )
    assert licences.scan_licences(create_documents_df(spark, [])).isEmpty()


def test_detects_licence_notices_in_sample_data(spark, data_dir):
    licence_by_notice = {
        "Released under the MIT License.": "MIT",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "All rights reserved.": ALL_RIGHTS_RESERVED,
    }
    results_by_id = b.collect_by_key(
        queries.document_licences(spark, data_dir), "doc_id"
    )
    for doc_id, text in read_rows(data_dir, "documents", "doc_id", "text"):
        assert set(results_by_id[doc_id].licences) == set(
            map(licence_by_notice.get, text.split("\n"))
        ) - {None}
