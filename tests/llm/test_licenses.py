from kinlink.llm.licenses import RULES, SENTENCES, licences


def found(spark, rows):
    df = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, place int")
    return sorted(map(tuple, licences(df).collect()))


def test_every_rule_is_recognised_in_running_text(spark):
    rows = [(k, "Some words. " + ".\n\n".join(SENTENCES[s].upper() for s in rule) + ". More") for k, (_, rule) in enumerate(RULES)]
    assert found(spark, rows) == [(k, name, 1) for k, (name, _) in enumerate(RULES)]


def test_order_wrapping_and_odd_rows(spark):
    mit = [SENTENCES["mit_grant"], SENTENCES["mit_notice"]]
    wrapped = ": \n".join(mit).replace("copy of this", "copy\n  of this") + "."
    rows = [
        (1, wrapped),
        (2, ". ".join(reversed(mit))),
        (3, "Released under the MIT License.\nText.\nLicensed under CC BY-NC 4.0.\nReleased under the MIT License."),
        (4, None), (5, ""), (6, "mit license mentioned in passing"), (7, "word " * 20000 + ". Licensed under the Apache License, Version 2.0."),
        (8, "Licensed under CC BY 4.0."), (8, "Licensed under CC BY 4.0."),
    ]
    want = [(1, "MIT", 1), (3, "CC-BY-NC-4.0", 1), (3, "MIT", 2), (7, "Apache-2.0", 1), (8, "CC-BY-4.0", 1)]
    assert found(spark, rows) == want


APACHE = """
   Copyright 2020 Somebody
   Licensed under the Apache License, Version 2.0 (the "License");
   you may not use this file except in compliance with the License.
   You may obtain a copy of the License at

       http://www.apache.org/licenses/LICENSE-2.0

   Unless required by applicable law or agreed to in writing, software
   distributed under the License is distributed on an "AS IS" BASIS,
   WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
   See the License for the specific language governing permissions and
   limitations under the License.
"""
GPL_2 = """
    This program is free software; you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation; either version 2 of the License, or
    (at your option) any later version.
"""
GPL_3 = """
    This program is free software: you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation, either version 3 of the License, or
    (at your option) any later version.
"""


def test_headers_as_published(spark):
    headers = {"Apache-2.0": APACHE, "GPL-2.0-or-later": GPL_2, "GPL-3.0-or-later": GPL_3}
    rows, want = [], []
    for k, (name, text) in enumerate(headers.items()):
        narrow = "\n".join(text.split())
        rows += [(3 * k, text), (3 * k + 1, text.replace("\n", "\n# ") + "\nimport os"), (3 * k + 2, narrow)]
        want += [(3 * k + i, name, 1) for i in range(3)]
    assert found(spark, rows) == want


def test_holder_may_have_any_name(spark):
    """The organisations are made up."""
    start = ". ".join(SENTENCES[s] for s in ("bsd_grant", "bsd_source", "bsd_binary")) + ".\n\n"
    rows = []
    for k, holder in enumerate(["Example Inc.", "the copyright holder", "the University of\n   Somewhere, Dept. of Tests,"]):
        rows.append((k, start + SENTENCES["bsd_endorse"].replace("the copyright holder", holder) + "."))
    rows.append((3, start + "Neither the name of the game nor its rules matter."))
    assert found(spark, rows) == [(k, "BSD-3-Clause", 1) for k in range(3)] + [(3, "BSD-2-Clause", 1)]


def test_empty_table(spark):
    assert found(spark, []) == []
