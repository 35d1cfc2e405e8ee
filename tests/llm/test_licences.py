import os

import pytest

from memberlens.llm.licences import NOTICES, OTHERS, UNKNOWN, scan_licences, train

#: The whole licence on one line.
MIT = (
    'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and '
    'associated documentation files (the "Software"), to deal in the Software without restriction, including '
    'without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell '
    'copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the '
    'following conditions: The above copyright notice and this permission notice shall be included in all '
    'copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY '
    'KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A '
    'PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR '
    'ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, '
    'OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.'
)


@pytest.fixture(scope="module")
def model():
    return train()


def test_notices_and_variants_are_told_apart(model):
    for family, notices in NOTICES.items():
        for notice in notices:
            assert model.classify(notice)[0] == family, notice
    # Wordings that aren't among the notices.
    for line, family in [
        ("This program is licensed under the Apache License, Version 2.0", "apache-2.0"),
        ("This software is released under the MIT License", "mit"),
        ("This project is licensed under the GNU General Public License, version 2", "gpl"),
        ("Text licensed under CC BY-NC 4.0", "cc-by-nc"),
        ("Copyright 2019. All rights reserved.", "proprietary"),
    ]:
        assert model.classify(line)[0] == family, line
    for line in [*OTHERS, "", "Mit.", "The library is open to the public until nine.", "The license plate of the car was not found.", "to the of the and in the"]:
        assert model.classify(line)[0] == UNKNOWN, line


def test_notices_within_paragraphs(model):
    parser = "The parser reads each file once and keeps the order of its rows"
    for paragraph, families in [
        (f"{parser}. Released under the MIT License.", {"mit"}),
        (f"{parser} and is released under the MIT License, so that anyone can build on it.", {"mit"}),
        (f"{parser}; the code is under the MIT License and the long manual that comes with it is under CC BY 4.0, as agreed.", {"mit", "cc-by"}),
        ("Copyright 2019 by the harbour museum and its friends in the city, all rights reserved, printed in Leeds.", {"proprietary"}),
        (" ".join(NOTICES["apache-2.0"][1:4]), {"apache-2.0"}),
        (" ".join(NOTICES["lgpl"][1:4]), {"lgpl"}),
        (MIT, {"mit"}),
        (f"{parser}. Many people think that the MIT License is shorter than others, which is true.", set()),
        (" ".join(OTHERS), set()),
    ]:
        assert set(model.notices(paragraph)) == families, paragraph


@pytest.mark.parametrize("sentence, family", [
    ("This library is MIT licensed.", "mit"),
    ("This tool is free software under the GNU Affero General Public License, version 3 or later.", "agpl"),
    ("The plugin is made available under the Eclipse Public License 2.0.", "epl"),
    ("Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted.", "isc"),
    ("Dieser Artikel ist lizenziert unter einer Creative Commons Namensnennung 4.0 International Lizenz.", "cc-by"),
    ("The whole project is available under the terms of the BSD license.", "bsd"),
    ("You can have it under the terms of the GNU GPL.", "gpl"),
    ("Source code is released under the Apache License 2.0.", "apache-2.0"),
    ("This package is released under the Mozilla Public License, version 2.0.", "mpl-2.0"),
    ("This program is licensed under the GNU Lesser General Public License, version 3.", "lgpl"),
])
def test_unseen_wordings(model, sentence, family):
    assert set(model.notices(sentence)) == {family}


@pytest.mark.parametrize("sentence", [
    # Licences that the classifier has never seen.
    "Licensed under the European Union Public Licence, version 1.2.",
    "This work is licensed under the Zope Public License, version 2.1.",
    "Released under the Microsoft Public License.",
    "This Font Software is licensed under the SIL Open Font License, Version 1.1.",
    "Licensed under the Academic Free License version 3.0.",
    "This program is licensed under the Common Development and Distribution License, version 1.0.",
    "Distributed under the Boost Software License, Version 1.0.",
    "You should have received a copy of the Open Software License along with this program.",
    # Licences that don't apply.
    "This is not licensed under the Apache License, Version 2.0.",
    "The code is no longer released under the MIT License.",
])
def test_other_licences_stay_unknown(model, sentence):
    assert model.notices(sentence) == {}


def test_documents_with_notices(spark, model):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    lines = {
        "Licensed under the Apache License, Version 2.0.": "apache-2.0", "Released under the MIT License.": "mit",
        "This work is licensed under the GNU General Public License, version 3.": "gpl", "Licensed under CC BY-NC 4.0.": "cc-by-nc", "All rights reserved.": "proprietary",
    }
    rows = scan_licences(docs, model=model).collect()
    for r in rows:
        assert r.licences == sorted({lines[x] for x in (r.text or "").split("\n") if x in lines}), r.doc_id
    assert sum(r.licence is not None for r in rows) > 5
    odd = spark.createDataFrame([(1, None, "x"), (1, None, "x"), (2, "Released under the MIT License.", None)], "doc_id int, text string, licence string")
    assert sorted((r.doc_id, r.licence, r.n_notices) for r in scan_licences(odd, model=model).collect() if r.licence) == [(2, "mit", 1)]
    assert scan_licences(odd.limit(0), model=model).collect() == []
