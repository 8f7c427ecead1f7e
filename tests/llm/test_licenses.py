import math
import random
import textwrap

import pytest
from pyspark.sql.functions import col, lit

from tabgauge.llm import licenses
from tabgauge.llm.license_templates import TEMPLATES
from tabgauge.llm.licenses import scan_licenses
from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.made_up import generate_text, with_conflicting_columns

FILES_SCHEMA = "repo string, path string, text string"
RESULT_COLUMNS = ["repo", "path", "license", "license_origin", "license_path"]
MIT = f"Copyright 2020 Made-up Holder. All rights reserved.\n\n{TEMPLATES['MIT'][1]}"
BSD = TEMPLATES["BSD-3-Clause"][1]
LATE_NOTICE = f"{generate_text(0, 99_000)}\nLicensed under CC BY-NC 4.0."
GPL_HEADER = "".join(
    f"# {line.strip()}\n" for line in TEMPLATES["GPL-2.0"][1].splitlines()
)

# Synthetic files, each followed by its expected license, license origin and license path.
FILE_TREE = [
    ("a", "LICENSE", MIT, "MIT", "own", "LICENSE"),
    ("a", "setup.py", "import os", "MIT", "inherited", "LICENSE"),
    ("a", "./src//deep/er/x.py", None, "MIT", "inherited", "LICENSE"),
    ("a", "src/gpl.py", f"{GPL_HEADER}\nimport os", "GPL-2.0", "own", "src/gpl.py"),
    ("a", "src/license.py", "license = load()", "MIT", "inherited", "LICENSE"),
    ("a", "src/tag.c", "// SPDX-License-Identifier: ISC", "ISC", "own", "src/tag.c"),
    ("a", "lib/COPYING.txt", BSD, "BSD-3-Clause", "own", "lib/COPYING.txt"),
    *[("a", "lib/in/y.c", "", "BSD-3-Clause", "inherited", "lib/COPYING.txt")] * 2,
    (
        "a",
        "library/z.c",
        "She lost her driving license.",
        "MIT",
        "inherited",
        "LICENSE",
    ),
    ("a", "odd/LICENSE", "Ask me first.", None, "none", "odd/LICENSE"),
    ("a", "odd/w.c", "", None, "none", "odd/LICENSE"),
    ("a", None, "", None, "none", None),
    ("b", "setup.py", "import os", None, "none", None),
    ("b", "long", LATE_NOTICE, "CC-BY-NC-4.0", "own", "long"),
    ("c", "LICENSE-MIT", TEMPLATES["MIT"][0], "MIT", "own", "LICENSE-MIT"),
    ("c", "LICENSE-ISC", TEMPLATES["ISC"][0], "ISC", "own", "LICENSE-ISC"),
    ("c", "tie.c", "", "ISC", "inherited", "LICENSE-ISC"),
    (None, "LICENSE", MIT, "MIT", "own", "LICENSE"),
    (None, "stray.c", "", None, "none", None),
    (None, None, None, None, "none", None),
]


def assert_file_tree_licenses(table) -> None:
    files = with_conflicting_columns(
        table(FILES_SCHEMA, [row[:3] for row in FILE_TREE]),
        "license",
        "match",
        "_own",
        "id",
    )
    assert_rows_equal(
        scan_licenses(files).select(RESULT_COLUMNS),
        [(*row[:2], *row[3:]) for row in FILE_TREE],
    )


def test_resolves_own_and_inherited_licenses(table):
    assert_file_tree_licenses(table)


def test_resolves_licenses_without_broadcast_joins(table, nothing_fits_broadcast):
    assert_file_tree_licenses(table)


def test_detects_notices_across_wordings_and_layouts(table):
    # Synthetic files. No single line of the wrapped header meets the similarity threshold.
    lines = textwrap.wrap(" ".join(TEMPLATES["MIT"][1].split()), 30)
    wrapped = "\n".join(lines)
    double_spaced = "\n\n".join(lines)
    body = generate_text(1, 2000)
    notice = "Released under CC BY-NC 4.0."
    title = "Attribution-NonCommercial 4.0 International"
    files = {
        "line": (f"{body}\n{notice}\n{body}", "CC-BY-NC-4.0"),
        "title": (f"Creative Commons {title}\n{body}", "CC-BY-NC-4.0"),
        "line of a comment": (f"# {body}\n# {notice}\n# {body}", "CC-BY-NC-4.0"),
        "paragraph": (f"{body}\n\n{wrapped}\n\n{body}", "MIT"),
        "windows": (f"{body}\n\n{wrapped}\n\n{body}".replace("\n", "\r\n"), "MIT"),
        "paragraph of a comment": (
            f"\n{wrapped}\n\n{body}".replace("\n", "\n# "),
            "MIT",
        ),
        "docstring": (f'"""\n{double_spaced}\n"""\n{body}', "MIT"),
        "single quotes": (f"'''\n{double_spaced}\n'''\n{body}", "MIT"),
        "bare block": (f"/*\n{double_spaced}\n*/\n{body}", "MIT"),
        "markup": (f"<!--\n{double_spaced}\n-->\n{body}", "MIT"),
        "free/LICENSE": (f"Legal Code\n\nCC0 1.0 Universal\n\n{body}", "CC0-1.0"),
        "free/below/heir": (body, "CC0-1.0"),
        "name": (f"{body}\nMIT\n{body}", "MIT"),
        "lower-case name": (f"license: mit\n{body}", "MIT"),
        "plain": (body, None),
        "ordinary words": (f"Komm mit.\nMit.\nRESERVED = (\n{body}", None),
        "numbers": (f'version: "3"\nweights: [\n1.0,\n2,\n]\n{body}', None),
    }
    result = scan_licenses(
        table(FILES_SCHEMA, [("r", path, text) for path, (text, _) in files.items()])
    )
    assert dict(result.select("path", "license").collect()) == {
        path: case[1] for path, case in files.items()
    }


@pytest.mark.parametrize("min_similarity", [0.1, 0.4, 1.0])
def test_passage_prefilter_does_not_change_results(table, monkeypatch, min_similarity):
    # Truncate, repeat and pad the templates so that scores fall on both sides of the threshold.
    rng = random.Random(0)
    texts = [template for variants in TEMPLATES.values() for template in variants]
    for seed, template in enumerate(texts * 12):
        words = template.split()[rng.randrange(3) :][: rng.randint(1, 40)]
        texts.append(
            " ".join(
                [*words * rng.randint(1, 3), generate_text(seed, rng.randrange(30))]
            )
        )
    files = table(FILES_SCHEMA, [("r", str(i), text) for i, text in enumerate(texts)])
    result = scan_licenses(files, min_similarity=min_similarity)
    assert result.filter(col("license").isNotNull()).count() > len(TEMPLATES)
    monkeypatch.setattr(licenses, "_may_match", lambda *_: lit(True))
    assert_rows_equal(
        result, collect_rows(scan_licenses(files, min_similarity=min_similarity))
    )


def test_custom_templates_match_without_legal_keywords(table):
    templates = table("license string, text string", [("Tea", "Buy me a tea some day")])
    assert (
        scan_licenses(table(FILES_SCHEMA, [("r", "f", "Buy me a tea")]), templates)
        .first()
        .license
    )


def test_cosine_similarity_matches_manual_calculation(table):
    templates = table(
        "license string, text string", [("A", "license a"), ("B", "license b")]
    )
    result = scan_licenses(
        table(FILES_SCHEMA, [("r", "f", "License a a")]), templates
    ).first()
    idf_seen_once = 1 + math.log(3 / 2)
    idf_unseen = 1 + math.log(3)
    tf_twice = 1 + math.log(2)
    passage = [1, tf_twice * idf_seen_once, idf_seen_once, idf_unseen]
    template = [1, idf_seen_once, idf_seen_once, 0]
    cosine = (
        math.sumprod(passage, template) / math.hypot(*passage) / math.hypot(*template)
    )
    assert (result.license, result.similarity) == ("A", pytest.approx(cosine))


def test_each_template_matches_its_own_license(table):
    rows = [
        (name, f"{i}/LICENSE", t)
        for name in TEMPLATES
        for i, t in enumerate(TEMPLATES[name])
    ]
    result = scan_licenses(table(FILES_SCHEMA, rows))
    assert result.filter(col("license") == col("repo")).count() == len(rows)


def test_handles_empty_input_and_empty_templates(table):
    assert scan_licenses(table(FILES_SCHEMA, [])).collect() == []
    result = scan_licenses(
        table(FILES_SCHEMA, [("r", "f", MIT)]), table("license string, text string", [])
    )
    assert_rows_equal(result.select(RESULT_COLUMNS), [("r", "f", None, "none", None)])
