import random
import re

import pytest

from tests.llm.support import frame, sentence
from trendmark.llm import licenses


def test_notices_are_found_wherever_they_stand(spark):
    rng = random.Random(4)
    docs, want = [None, "", "license", sentence(rng, 400)], set()
    for k in range(60):
        name, text = licenses.TEMPLATES[k % len(licenses.TEMPLATES)]
        want.add((len(docs), name))
        docs.append(f"{sentence(rng, rng.randint(0, 300))}\n{text.upper()} {sentence(rng, rng.randint(0, 40))}")
    # One BSD notice holds another, so side by side they are one; all others are found side by side.
    apart = [(name, t) for name, t in licenses.TEMPLATES if name not in ("BSD-2-Clause", "BSD-2-Clause OR BSD-3-Clause")]
    for between, templates in ((" -- ", apart), (f" {sentence(rng, 600)} ", licenses.TEMPLATES)):
        want |= {(len(docs), name) for name, _ in templates}
        docs.append(between.join(t for _, t in templates))
    found = licenses.find_notices(frame(spark, docs)).collect()
    assert {(r.doc_id, r.license) for r in found} == want and len(found) == len(want)
    assert all(r.containment == 1 for r in found)


def test_close_notices_are_all_found(spark):
    texts = dict(reversed(licenses.TEMPLATES))  # the first wording of each license
    mit = licenses.TEMPLATES[4][1].replace("files,", 'files (the "Software"),')
    gpl = texts["GPL-3.0"]
    docs = [f"{texts['Apache-2.0']} {mit}", f"{mit} {texts['Apache-2.0']}", mit]
    docs += [f"{'word ' * k}licensed under the GNU General Public {'word ' * k}{gpl}" for k in range(12)]
    docs += [f"{gpl} {texts['GPL-2.0'].replace('This', 'The')}", f"{texts['GPL-2.0'].replace('This', 'The')} {gpl}"]
    found = {}
    for r in licenses.find_notices(frame(spark, docs)).collect():
        found.setdefault(r.doc_id, set()).add(r.license)
    both = {"Apache-2.0", "MIT"}
    assert [found[i] for i in range(len(docs))] == [both, both, {"MIT"}] + [{"GPL-3.0"}] * 12 + [{"GPL-2.0", "GPL-3.0"}] * 2


NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the {} as published by "
    "the Free Software Foundation, either version {} of the License, or (at your option) any later version."
)


def contained(text, template):
    """Share of a template's shingles that the text holds."""
    grams = lambda t: (lambda w: {tuple(w[i : i + 5]) for i in range(len(w) - 4)})(re.findall(r"[^\W_]+", t.lower()))
    return len(grams(text) & grams(template)) / len(grams(template))


def test_related_licenses_are_told_apart(spark):
    bsd = dict(licenses.TEMPLATES)
    texts = {
        "GPL-2.0": NOTICE.format("GNU General Public License", 2), "GPL-3.0": NOTICE.format("GNU General Public License", 3),
        "LGPL-2.1": NOTICE.format("GNU Lesser General Public License", 2.1), "LGPL-3.0": NOTICE.format("GNU Lesser General Public License", 3),
        "AGPL-3.0": NOTICE.format("GNU Affero General Public License", 3),
        "BSD-2-Clause": f"Copyright (c) 2020 A. {bsd['BSD-2-Clause']} THIS SOFTWARE IS PROVIDED AS IS",
        "BSD-3-Clause": f"Copyright (c) 2020 A. {bsd['BSD-3-Clause'].replace('copyright holder', 'A')} THIS SOFTWARE IS PROVIDED AS IS",
    }
    found = licenses.find_notices(frame(spark, texts.values())).collect()
    assert sorted((r.doc_id, r.license) for r in found) == list(enumerate(texts))
    for row in found:
        text = list(texts.values())[row.doc_id]
        assert row.containment == pytest.approx(max(contained(text, t) for name, t in licenses.TEMPLATES if name == row.license))


def test_templates_without_a_shingle_are_refused(spark):
    with pytest.raises(ValueError, match="fewer than 5 words"):
        licenses.find_notices(frame(spark, ["a"]), (("X", "X license"),))


def test_partial_notices_need_most_of_the_words(spark):
    words = licenses.TEMPLATES[4][1].split()
    docs = frame(spark, [" ".join(words[: len(words) * 9 // 10]), " ".join(words[: len(words) // 2])])
    assert [(r.doc_id, r.license) for r in licenses.find_notices(docs).collect()] == [(0, "MIT")]
    assert licenses.find_notices(docs.limit(0)).count() == 0


def test_bands_bound_the_miss():
    for rows in (1, 2, 3):
        count = licenses.bands(0.5, rows, 1e-6)
        assert (1 - 0.5**rows) ** count <= 1e-6 < (1 - 0.5**rows) ** (count - 1)


def test_bands_suit_windows_full_of_other_notices():
    for size in (4, 8, 32):  # of a class; its smallest template, and a full window that holds 0.8 of it
        template = size // 2 + 1
        shared = -(-template * 4 // 5)
        assert licenses.lowest_jaccard(0.8) <= shared / (2 * size + template - shared) < 0.4
