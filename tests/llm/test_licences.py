"""Licence detection tests: formatting changes still match, while changes in meaning do not."""

import textwrap

import pytest

from isohyet.llm import queries
from isohyet.llm.known_licences import (
    APACHE_HEADER,
    FULL_TEXTS,
    KNOWN_TEXTS,
    MIT,
    MPL_HEADER,
)
from isohyet.llm.licences import find_licences, read_licence_texts, scan_licences
from tests.llm.support import make_corpus_df, read_rows
from tests.support import collect_rows


@pytest.mark.side_by_side
def test_each_known_text_matches_only_its_own_licence(spark):
    actual = collect_rows(
        scan_licences(make_corpus_df(spark, [text for _, text in KNOWN_TEXTS]))
    )
    assert actual == [
        (doc_id, [licence], True) for doc_id, (licence, _) in enumerate(KNOWN_TEXTS)
    ]


@pytest.mark.side_by_side
def test_matches_reformatted_but_not_reworded_texts(spark):
    # The copyright holders are fictional.
    commented_mit = "\r\n".join(
        f" * {line}"
        for line in ["Copyright (c) 2031 Example Ltd", *textwrap.wrap(MIT.upper(), 50)]
    )
    bsd = (
        FULL_TEXTS["BSD-3-Clause"][1]
        .replace("1.", "a)")
        .replace("2.", "*")
        .replace("copyright holder", "copyright\nowner")
    )
    cases = [
        (commented_mit, ["MIT"], True),
        (
            "© Someone\n"
            + MIT.replace("sublicense", "sub-licence")
            .replace('"', "“")
            .replace(" and ", " & "),
            ["MIT"],
            True,
        ),
        (bsd, ["BSD-3-Clause"], True),
        (
            f"Intro.\n\n{MPL_HEADER.replace('https', 'http')}\n  \nBody.\nALL RIGHTS RESERVED",
            ["LicenseRef-All-Rights-Reserved", "MPL-2.0"],
            False,
        ),
        (MIT.replace("is hereby granted", "is not hereby granted"), [], False),
        ("Not released under the MIT License.", [], False),
        ("Licensed under CC BY-NC 3.0.", [], False),
    ]
    actual = collect_rows(
        scan_licences(make_corpus_df(spark, [text for text, _, _ in cases]))
    )
    assert actual == [(doc_id, *case[1:]) for doc_id, case in enumerate(cases)]


@pytest.mark.side_by_side
def test_embedded_multi_paragraph_licence_matches_only_when_intact(spark):
    grant, condition, disclaimer = MIT.split("\n\n")
    header = textwrap.indent(APACHE_HEADER, " * ", lambda _: True)
    rows = [
        (1, f"/*\n{header}\n */\npackage example;"),
        (2, f"Usage\n\nRun it.\n\n{FULL_TEXTS['BSD-3-Clause'][1]}\n\nThanks."),
        (3, f"Intro.\n\n{MIT}\n\nAgain:\n\n{MIT}"),
        (3, f"Intro.\n\n{MIT}\n\nAgain:\n\n{MIT}"),
        (4, f"{grant}\n\n{condition}\n\nUse it only for good.\n\n{disclaimer}"),
        (5, f"{condition}\n\n{grant}\n\n{disclaimer}"),
        (6, f"{grant}\n\n{condition}\n\nThe end."),
        (6, f"One.\n\nTwo.\n\n{disclaimer}"),
    ]
    assert collect_rows(
        find_licences(make_corpus_df(spark, rows)),
        "doc_id",
        "licence",
        "scope",
        "position",
    ) == [
        (1, "Apache-2.0", "passage", 0),
        (2, "BSD-3-Clause", "passage", 2),
        (3, "MIT", "passage", 1),
        (3, "MIT", "passage", 5),
    ]


@pytest.mark.side_by_side
def test_does_not_combine_paragraphs_from_different_layouts(spark):
    layouts = [("Own", "Use\n\nit freely"), ("Own", "Use it\n\nfreely")]
    catalog_df = spark.createDataFrame(layouts, "licence string, text string")
    docs_df = make_corpus_df(
        spark, ["Intro\n\nUse\n\nfreely", "Intro\n\nUse it\n\nfreely"]
    )
    assert collect_rows(scan_licences(docs_df, catalog_df)) == [
        (0, [], False),
        (1, ["Own"], False),
    ]


@pytest.mark.side_by_side
def test_reads_licence_catalog_from_directory(spark, tmp_path):
    (tmp_path / "Own-1.0.txt").write_text("Use it.\n\nShare it.\n")
    (tmp_path / "Other").write_text("Keep it.")
    docs_df = make_corpus_df(spark, ["use it, share it", "Intro\nKeep it!"])
    result_df = scan_licences(docs_df, read_licence_texts(spark, str(tmp_path)))
    assert collect_rows(result_df) == [(0, ["Own-1.0"], True), (1, ["Other"], False)]


@pytest.mark.side_by_side
def test_handles_edge_case_rows_with_custom_catalog(spark):
    catalog_df = spark.createDataFrame(
        [("Own", "Use it."), ("Own", "USE IT"), ("Blank", "..."), ("Null", None)],
        "licence string, text string",
    )
    docs_df = make_corpus_df(
        spark,
        [
            (1, None),
            (2, ""),
            (3, "use it"),
            (3, "use it"),
            (4, "line\n" * 100_000 + "Use it!"),
            (None, "Use it"),
        ],
    )
    matched = [
        (3, ["Own"], True),
        (3, ["Own"], True),
        (4, ["Own"], False),
        (None, ["Own"], True),
    ]
    assert collect_rows(scan_licences(docs_df, catalog_df)) == [
        (1, [], False),
        (2, [], False),
        *matched,
    ]
    assert collect_rows(
        find_licences(docs_df, catalog_df).filter("doc_id = 4"), "scope", "position"
    ) == [("line", 100_000)]


@pytest.mark.side_by_side
def test_query_finds_all_licence_notices_in_sample_corpus(spark, data_dirs):
    rows = sorted(read_rows(data_dirs["sf0.01"], "documents", "doc_id", "text"))
    actual = collect_rows(
        queries.licence_scan(spark, data_dirs["sf0.01"]), "doc_id", "licences"
    )
    expected = [
        (doc_id, any(word in text.lower() for word in ("license", "rights reserved")))
        for doc_id, text in rows
    ]
    assert [(doc_id, bool(licences)) for doc_id, licences in actual] == expected
