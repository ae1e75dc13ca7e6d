import math
import random
import re
import textwrap
from collections import Counter

import pytest

from feedhouse.llm.licence_templates import (
    HEADERS,
    RIGHTS_RESERVED,
    TITLES,
    load_licence_text,
)
from feedhouse.llm.licences import UNRECOGNISED, scan_licences
from tests.llm.samples import random_text, words
from tests.support import make_df, rows_of

FILES = (
    "doc_id bigint, path string, text string, licence string, file string, match string"
)
TEMPLATES = "licence string, text string"


def format_comment(prefix, text):
    return "".join(f"{prefix} {line}\n" for line in textwrap.wrap(text, 60))


def test_files_use_own_header_or_inherit_from_nearest_licence_file(spark):
    mit = (
        f"Copyright (c) Somebody\n\n{textwrap.fill(HEADERS['MIT'])}\n\n{random_text(1)}"
    )
    bsd = f"All rights reserved.\n\n{textwrap.fill(HEADERS['BSD-3-Clause'])}"
    gpl_2 = "import os\n" + format_comment("#", HEADERS["GPL-2.0"]) + random_text(2)
    trailing_notice = (
        f"{random_text(3, 40_000)}\nLicensed under the Apache License, Version 2.0."
    )
    cases = [
        (1, "a/LICENSE", mit, "MIT", "licence_file", None),
        (2, "a/x.txt", random_text(4), "MIT", "inherited", "a/LICENSE"),
        (2, "a/x.txt", random_text(4), "MIT", "inherited", "a/LICENSE"),
        (3, "/a/./b//c/y.txt", None, "MIT", "inherited", "a/LICENSE"),
        (4, "a/v/COPYING.txt", bsd, "BSD-3-Clause", "licence_file", None),
        (5, "a/v/deep/z.c", "", "BSD-3-Clause", "inherited", "a/v/COPYING.txt"),
        (6, "a/v/own.py", gpl_2, "GPL-2.0", "header", None),
        (7, "ab/x.txt", random_text(5), None, "none", None),
        (8, "a/odd/Licence.md", random_text(6), UNRECOGNISED, "licence_file", None),
        (
            9,
            "a/odd/x.txt",
            random_text(7),
            UNRECOGNISED,
            "inherited",
            "a/odd/Licence.md",
        ),
        (10, None, trailing_notice, "Apache-2.0", "header", None),
        (11, None, random_text(8), None, "none", None),
        (12, "c/x", "// SPDX-License-Identifier: LGPL-2.1", "LGPL-2.1", "header", None),
        (
            13,
            "c/y",
            f"{random_text(9)}\nAll rights reserved.",
            RIGHTS_RESERVED,
            "header",
            None,
        ),
        (
            14,
            "t/LICENSE-2",
            "Released under the ISC License.",
            "ISC",
            "licence_file",
            None,
        ),
        (
            15,
            "t/LICENSE-1",
            "Released under the ISC License.",
            "ISC",
            "licence_file",
            None,
        ),
        (
            None,
            "t/x",
            "We spoke about a driving license.",
            "ISC",
            "inherited",
            "t/LICENSE-1",
        ),
    ]
    result_df = scan_licences(
        make_df(spark, FILES, [case[:3] for case in cases]).coalesce(2)
    )
    actual = rows_of(result_df, "doc_id", "path", "licence", "origin", "inherited_from")
    assert Counter(actual) == Counter(case[:2] + case[3:] for case in cases)


def test_detects_notice_next_to_copyright_statement(spark):
    # The copyright holders and their notices are fictional.
    cases = [
        ("Copyright (c) 2020 Acme Inc. All rights reserved.", RIGHTS_RESERVED),
        ("Copyright 2020 Acme Inc. Released under the MIT License.", "MIT"),
        (
            "Copyright 2011 Birch Ltd. All rights reserved. Released under the MIT License.",
            "MIT",
        ),
        (
            "Licensed under the Apache License, Version 2.0. Copyright 2012 Cedar Co.",
            "Apache-2.0",
        ),
        ("# Copyright 2013 Dune Works. Released under\n# the MIT License.", "MIT"),
        (
            "/*! elm.js 4.7 | (c) 2014 Elm Team | Released under the MIT License */",
            "MIT",
        ),
        (
            "Copyright 2015 Fern Labs, licensed under the Apache License, Version 2.0",
            "Apache-2.0",
        ),
        ("© 2016 Gorse Media Group All Rights Reserved", RIGHTS_RESERVED),
    ]
    rows = [
        (n, str(n), f"{random_text(n)}\n{text}\n{random_text(n + 1)}")
        for n, (text, _) in enumerate(cases)
    ]
    result_df = scan_licences(
        make_df(spark, FILES, [*rows, (99, "LICENSE", HEADERS["ISC"])])
    )
    expected = [(n, licence, "header", 1.0) for n, (_, licence) in enumerate(cases)]
    assert rows_of(result_df, "doc_id", "licence", "origin", "cosine")[:-1] == expected


def test_identifies_full_licence_texts_and_distinguishes_variants(spark):
    affero = load_licence_text("GPL-3.0").replace("GNU GENERAL", "GNU AFFERO GENERAL")
    clauses = HEADERS["BSD-3-Clause"].replace(". ", ".\n\n").replace(": ", ":\n\n")
    two_headers = (
        format_comment("//", HEADERS["Apache-2.0"])
        + "\n"
        + format_comment("//", HEADERS["GPL-3.0"])
    )
    cases = {
        **{
            f"{licence}/LICENSE": (load_licence_text(licence), licence)
            for licence in TITLES
        },
        "affero/COPYING": (
            affero.replace("GNU General", "GNU Affero General"),
            "AGPL-3.0",
        ),
        "more/LICENSE": (
            f"{load_licence_text('MPL-2.0')}\n\n{HEADERS['GPL-2.0']}",
            "GPL-2.0 AND MPL-2.0",
        ),
        "bsd/LICENSE": (f"All rights reserved.\n\n{clauses}", "BSD-3-Clause"),
        "vague/LICENSE": ("Some works are\nreleased under this License.", UNRECOGNISED),
        "a": ("Licensed under CC BY-ND 4.0.", "CC-BY-ND-4.0"),
        "b": ("Licensed under CC BY-NC-SA 4.0.", "CC-BY-NC-SA-4.0"),
        "c": ("Licensed under CC BY 3.0.", None),
        "d": ("Licensed under the Apache License, Version 1.1.", None),
        "e": ("SPDX-License-Identifier: EPL-2.0", None),
        "f.c": (two_headers, "Apache-2.0 AND GPL-3.0"),
        "p/LICENSE": (HEADERS["MIT"], "MIT"),
        "p/src/license.py": ("def check_key(): ...", "MIT"),
        "p/src/main.py": ("import license", "MIT"),
        "q/LICENSE-MIT": (HEADERS["MIT"], "MIT"),
        "q/LICENSE-GPL": (load_licence_text("GPL-3.0"), "GPL-3.0"),
        "q/main.c": ("", "GPL-3.0 AND MIT"),
    }
    rows = [(n, path, text) for n, (path, (text, _)) in enumerate(cases.items())]
    filler_rows = [(n, None, random_text(n)) for n in range(100, 400)]
    for input_rows in (rows, rows + filler_rows):
        result_df = scan_licences(make_df(spark, FILES, input_rows).coalesce(2)).dropna(
            subset="path"
        )
        assert dict(rows_of(result_df, "path", "licence")) == {
            path: case[1] for path, case in cases.items()
        }


def test_inheritance_in_random_tree_matches_ancestor_lookup(spark):
    rng = random.Random(4)
    templates = {
        f"L{number}": random_text(f"licence {number}", 25) for number in range(4)
    }
    files = {}
    for number in range(300):
        folder = "/".join(["top", *rng.choices("abc", k=rng.randrange(1, 5))])
        name = f"LICENSE-{number}" if rng.random() < 0.08 else f"file-{number}"
        files[folder, name] = rng.sample(
            sorted(templates), rng.choice([0, 0, 0, 1, 1, 2])
        )

    def resolve_licences(folder, name):
        if name.startswith("LICENSE") or files[folder, name]:
            return sorted(files[folder, name] or [UNRECOGNISED])
        while folder:
            licence_files = [
                file
                for file in files
                if file[0] == folder and file[1].startswith("LICENSE")
            ]
            if licence_files:
                return sorted(
                    {
                        licence
                        for file in licence_files
                        for licence in resolve_licences(*file)
                    }
                )
            folder = folder.rpartition("/")[0]
        return []

    def make_text(seed, licences):
        formatters = [
            lambda t: f"\n{format_comment('#', t)}",
            "\n{}\n".format,
            ". {}. ".format,
        ]
        return "".join(
            random_text(seed) + rng.choice(formatters)(templates[name])
            for name in licences
        )

    rows = [
        (n, "/".join(file), make_text(n, licences))
        for n, (file, licences) in enumerate(files.items())
    ]
    # L9 duplicates the text of L0, so the tie-break must always select L0.
    templates_df = make_df(
        spark, TEMPLATES, [*templates.items(), ("L9", templates["L0"])]
    )
    result_df = scan_licences(make_df(spark, FILES, rows), templates_df)
    assert dict(rows_of(result_df, "path", "licences")) == {
        "/".join(f): resolve_licences(*f) for f in files
    }


def test_root_licence_file_applies_to_all_files(spark):
    rows = [(1, "LICENSE", HEADERS["Unlicense"]), (2, "x", ""), (3, "a/b/c/d/e", "")]
    result_df = scan_licences(make_df(spark, FILES, rows))
    assert rows_of(result_df, "licence") == [("Unlicense",)] * 3


def test_cosine_similarities_match_brute_force(spark):
    templates = {f"L{number}": words(number, 20) for number in range(4)}
    doc_terms = {
        number: templates[f"L{number % 4}"][: number // 3]
        + words(f"filler {number}", number % 5)
        for number in range(60)
    }
    doc_freqs = Counter(term for terms in doc_terms.values() for term in set(terms))

    def compute_tfidf_vector(terms):
        weights = {
            term: (1 + math.log(count)) * (math.log(61 / (1 + doc_freqs[term])) + 1)
            for term, count in Counter(re.findall(r"\w+", " ".join(terms))).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    result_df = scan_licences(
        make_df(
            spark,
            FILES,
            [(n, f"{n}/x", " ".join(terms)) for n, terms in doc_terms.items()],
        ),
        make_df(
            spark,
            TEMPLATES,
            [(name, " ".join(terms)) for name, terms in templates.items()],
        ),
        min_cosine=0.6,
    )
    for doc_id, licence, cosine in rows_of(result_df, "doc_id", "licence", "cosine"):
        doc_vector = compute_tfidf_vector(doc_terms[doc_id])
        max_cosine, name = max(
            (
                sum(
                    doc_vector.get(term, 0) * weight
                    for term, weight in compute_tfidf_vector(terms).items()
                ),
                name,
            )
            for name, terms in templates.items()
        )
        expected = (
            (name, pytest.approx(max_cosine, abs=1e-6))
            if max_cosine >= 0.6
            else (None, None)
        )
        assert (licence, cosine) == expected


def test_empty_input_returns_no_rows(spark):
    assert scan_licences(make_df(spark, FILES, [])).collect() == []
