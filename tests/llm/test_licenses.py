"""Tests for license detection, using fictional repositories and copyright holders."""

import hashlib
import math
import random
import textwrap
from collections import Counter
from itertools import pairwise
from pathlib import Path, PurePosixPath

import pytest
from pyspark.sql.functions import lit

from taktline.llm.license_templates import (
    SPDX_TAG_PREFIX,
    LICENSE_TEXTS,
    built_in_templates,
)
from taktline.llm.licenses import (
    UNRECOGNISED,
    scan_licenses,
    compute_template_similarity,
)
from tests.helpers import assert_same_rows, rows_of, table
from tests.llm.corpora import CONFLICTING_COLUMNS, random_text

# Real-world sample: Go's published license header, with its original line breaks.
GO_HEADER = """\
Copyright (c) 2009 The Go Authors. All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are
met:

   * Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer.
   * Redistributions in binary form must reproduce the above
copyright notice, this list of conditions and the following disclaimer
in the documentation and/or other materials provided with the
distribution.
   * Neither the name of Google Inc. nor the names of its
contributors may be used to endorse or promote products derived from
this software without specific prior written permission.
"""


def make_source_files_df(spark, files):
    rows = [(doc_id, *file) for doc_id, file in enumerate(files)]
    files_df = table(
        spark, rows, "doc_id bigint, repository string, path string, text string"
    )
    return files_df.withColumns(
        dict.fromkeys([*CONFLICTING_COLUMNS, "license", "folder"], lit("extra"))
    )


def make_license_header(license_text):
    notice = f"Copyright (c) 2019-2024 Jo Doe\nAll rights reserved.\n\n{textwrap.fill(license_text)}"
    return textwrap.indent(notice, "# ", bool) + "\n\nimport sys\n"


def test_template_similarity_matches_reference_tfidf_cosine(spark):
    templates = {"A": "red red green blue", "B": "green yellow", "C": "black"}
    notices = ["red green green", "yellow other words", "nothing shared"]

    def count_terms(text):
        return Counter([*text.split(), *pairwise(text.split())])

    def vectorize(text):
        doc_freqs = Counter(
            term for template in templates.values() for term in count_terms(template)
        )
        weights = {
            term: (1 + math.log(n))
            * (1 + math.log(3 / doc_freqs[term]) if doc_freqs[term] else 1)
            for term, n in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    expected = [
        (hashlib.md5(notice.encode()).hexdigest(), name, cosine)
        for notice in notices
        for name, template in templates.items()
        if (
            cosine := sum(
                w * vectorize(template).get(t, 0) for t, w in vectorize(notice).items()
            )
        )
    ]
    actual = compute_template_similarity(
        table(spark, [(notice,) for notice in notices * 2], "text string"),
        table(spark, list(templates.items()), "license string, text string"),
    )
    assert_same_rows(actual, expected, tolerance=1e-5)


def test_detects_license_notices_at_any_position(spark):
    rng = random.Random(1)
    cases = [
        *built_in_templates(),
        *(
            (name, make_license_header(license_text))
            for name, license_text in LICENSE_TEXTS.items()
        ),
        (
            "MIT",
            f"{random_text(rng, 30_000)}\nReleased under the MIT Licence.\n{random_text(rng, 9)}",
        ),
        (
            "GPL-3.0",
            "This work is licensed under the GNU General Public License, version 3.",
        ),
        ("CC-BY-NC-4.0", "All rights reserved.\nLicensed under CC BY-NC 4.0."),
        (None, "She lost her driving license in the river last year."),
        (None, "Licensed under the"),
        (None, random_text(rng, 100)),
        (None, ""),
        (None, None),
    ]
    files = make_source_files_df(
        spark, [("code", f"{n}.py", text) for n, (_, text) in enumerate(cases)]
    )
    actual = scan_licenses(files).orderBy("doc_id").collect()
    assert [row.license for row in actual] == [name for name, _ in cases]


def test_restricted_code_does_not_match_or_inherit_permissive_license(spark):
    cases = [
        *(
            (UNRECOGNISED, SPDX_TAG_PREFIX + name)
            for name in ("Proprietary", "BUSL-1.1", "SSPL-1.0", "MIT-0")
        ),
        (UNRECOGNISED, f"{SPDX_TAG_PREFIX}(MIT OR ISC) AND Proprietary"),
        (
            UNRECOGNISED,
            f"{SPDX_TAG_PREFIX}BUSL-1.1\nChange License: Apache License, Version 2.0",
        ),
        (UNRECOGNISED, "Licensed under the Elastic License, Version 2.0"),
        (
            UNRECOGNISED,
            "All rights reserved. Licensed under the Apache License, Version 1.1",
        ),
        (UNRECOGNISED, "This file is not licensed under the MIT License."),
        ("MIT", f"/* {SPDX_TAG_PREFIX}MIT OR Proprietary */"),
        ("GPL-2.0", f"// {SPDX_TAG_PREFIX}GPL-2.0-or-later WITH Some-exception"),
        ("ISC", "The roof was not covered by the permission."),
        ("ISC", LICENSE_TEXTS["ISC"]),
    ]
    paths = [*(f"{n}.c" for n in range(len(cases) - 1)), "LICENSE"]
    files = make_source_files_df(
        spark, [("code", path, text) for path, (_, text) in zip(paths, cases)]
    )
    actual = scan_licenses(files).orderBy("doc_id").collect()
    assert [row.license for row in actual] == [name for name, _ in cases]


def test_full_license_texts_are_identified_or_marked_unrecognised(spark):
    expected = {
        "BSD": "BSD-3-Clause",
        "GPL-2": "GPL-2.0",
        "GPL-3": "GPL-3.0",
        "LGPL-2": "LGPL-2.0",
    }
    expected |= {
        name: name for name in ("Apache-2.0", "CC0-1.0", "LGPL-2.1", "MPL-2.0")
    }
    expected |= {"LGPL-3": "LGPL-3.0"}
    expected |= dict.fromkeys(
        ("Artistic", "GFDL-1.3", "GPL-1", "MPL-1.1"), UNRECOGNISED
    )
    paths = [
        path
        for path in Path("/usr/share/common-licenses").glob("*")
        if path.name in expected
    ]
    if not paths:
        pytest.skip("this system has no folder of licence texts")
    files = make_source_files_df(
        spark, [(path.name, "LICENSE", path.read_text()) for path in paths]
    )
    actual = dict(scan_licenses(files).select("repository", "license").collect())
    assert actual == {path.name: expected[path.name] for path in paths}


def test_custom_template_matches_without_english_license_keywords(spark):
    german = "Die Nutzung dieser Datei ist jedermann erlaubt.\n\nÄnderungen sind zu kennzeichnen."
    templates = table(
        spark, [("Frei", german), ("Leer", None)], "license string, text string"
    )
    files = [
        ("code", "a", german),
        ("code", "b", make_license_header(german)),
        ("code", "c", "Nutzung"),
    ]
    actual = scan_licenses(make_source_files_df(spark, files), templates).select(
        "path", "license"
    )
    assert rows_of(actual) == [("a", "Frei"), ("b", "Frei"), ("c", None)]


def test_license_inheritance_matches_reference_on_random_directory_trees(spark):
    rng, tree = random.Random(4), {}
    notices = [*LICENSE_TEXTS.items(), (UNRECOGNISED, f"{SPDX_TAG_PREFIX}Proprietary")]
    for _ in range(200):
        name = rng.choice(("LICENSE", "a.c", "b.c", "c.c", "d.c"))
        path = PurePosixPath(*rng.choices("xyz", k=rng.randrange(5)), name)
        has_notice = name == "LICENSE" or rng.random() < 0.2
        tree[rng.choice("rst"), path] = (
            rng.choice(notices) if has_notice else (None, random_text(rng, 9))
        )

    def resolve_license(repository, path):
        search_paths = (path, *(parent / "LICENSE" for parent in path.parents))
        licenses = (
            (tree.get((repository, candidate), [None])[0], str(candidate))
            for candidate in search_paths
        )
        return next((pair for pair in licenses if pair[0]), (None, None))

    files = [
        (repository, str(path), text) for (repository, path), (_, text) in tree.items()
    ]
    actual = scan_licenses(make_source_files_df(spark, files)).select(
        "doc_id", "license", "stated_in"
    )
    assert rows_of(actual) == rows_of(
        (n, *resolve_license(*file)) for n, file in enumerate(tree)
    )


def test_line_wrapped_header_is_scored_on_all_clauses(spark):
    code = "".join(f"value = compute(item{n}, other)\n" for n in range(300))
    filler = textwrap.fill(random_text(random.Random(2), 600))
    comment = textwrap.indent(GO_HEADER.replace("\n\n", "\n"), "// ")
    short_notice = "Licensed under the GNU General\nPublic License,\nversion 3"
    cases = [
        ("BSD-3-Clause", GO_HEADER),
        ("BSD-3-Clause", comment),
        ("BSD-3-Clause", f"{code}{comment}{code}"),
        ("GPL-3.0", f"{filler}\n{short_notice}\n{filler}"),
    ]
    files = make_source_files_df(
        spark, [("code", f"{n}.go", text) for n, (_, text) in enumerate(cases)]
    )
    actual = scan_licenses(files).orderBy("doc_id").collect()
    assert [row.license for row in actual] == [name for name, _ in cases]


def test_header_window_covers_longest_custom_template(spark):
    rng = random.Random(3)
    template_texts = {
        "Opens": f"Permission {random_text(rng, 400)}",
        "Ends": f"{random_text(rng, 400)} license",
    }
    templates = table(
        spark, list(template_texts.items()), "license string, text string"
    )
    files = [
        ("code", name, make_license_header(text))
        for name, text in template_texts.items()
    ]
    actual = scan_licenses(make_source_files_df(spark, files), templates).select(
        "path", "license", "cosine"
    )
    assert rows_of(actual) == rows_of((name, name, 1.0) for name in template_texts)


def test_files_inherit_from_nearest_license_file_in_same_repository(spark):
    cases = {
        ("a", "LICENSE", LICENSE_TEXTS["MIT"]): ("MIT", "license_file", "LICENSE"),
        ("a", "src/deep/er/main.py", "code"): ("MIT", "inherited", "LICENSE"),
        ("a", "lib/COPYING", LICENSE_TEXTS["GPL-2.0"]): (
            "GPL-2.0",
            "license_file",
            "lib/COPYING",
        ),
        ("a", "./lib//x/util.py", None): ("GPL-2.0", "inherited", "lib/COPYING"),
        ("a", "library/util.py", ""): ("MIT", "inherited", "LICENSE"),
        ("a", "lib/own.py", LICENSE_TEXTS["ISC"]): ("ISC", "header", "lib/own.py"),
        ("a", "odd/LICENSE.txt", "Ask Jo first."): (
            UNRECOGNISED,
            "license_file",
            "odd/LICENSE.txt",
        ),
        ("a", "odd/license.py", "code"): (UNRECOGNISED, "inherited", "odd/LICENSE.txt"),
        ("a", None, "code"): ("MIT", "inherited", "LICENSE"),
        ("b", "lib/util.py", "code"): (None, None, None),
        (None, "LICENSE-1", LICENSE_TEXTS["MIT"]): ("MIT", "license_file", "LICENSE-1"),
        (None, "LICENSE-2", LICENSE_TEXTS["ISC"]): ("ISC", "license_file", "LICENSE-2"),
        (None, "tied.py", "code"): ("ISC", "inherited", "LICENSE-2"),
    }
    files = make_source_files_df(spark, cases)
    actual = scan_licenses(files.union(files)).select(
        "doc_id", "license", "basis", "stated_in"
    )
    assert rows_of(actual) == rows_of(
        [(n, *expected) for n, expected in enumerate(cases.values())] * 2
    )
