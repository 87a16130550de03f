"""Recognise licences in documents by their sentences.

Known licence sentences have identifiers. They are looked for wherever a sentence or line may start,
however the text is wrapped, and the identifiers found, in order, are matched against rules: each
licence is a sequence of sentences, between which other text may stand.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Identifier, and a licence sentence as its publisher words it. Marks, case and line ends do not count.
SENTENCES = {
    "mit_name": "Released under the MIT License",
    "mit_licensed": "Licensed under the MIT License",
    "mit_title": "The MIT License (MIT)",
    "mit_short_title": "MIT License",
    "mit_grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
    "software and associated documentation files (the \"Software\"), to deal in the Software without "
    "restriction, including without limitation the rights to use, copy, modify, merge, publish, "
    "distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the "
    "Software is furnished to do so, subject to the following conditions",
    "mit_notice": "The above copyright notice and this permission notice shall be included in all copies "
    "or substantial portions of the Software",
    "isc_grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
    "without fee is hereby granted, provided that the above copyright notice and this permission notice "
    "appear in all copies",
    "apache_name": "Licensed under the Apache License, Version 2.0",
    "apache_the_license": "Licensed under the Apache License, Version 2.0 (the \"License\")",
    "apache_comply": "you may not use this file except in compliance with the License",
    "apache_as_is": "Unless required by applicable law or agreed to in writing, software distributed under "
    "the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, "
    "either express or implied",
    "gpl3_name": "This work is licensed under the GNU General Public License, version 3",
    "gpl_any_2": "you can redistribute it and/or modify it under the terms of the GNU General Public "
    "License as published by the Free Software Foundation; either version 2 of the License, or (at your "
    "option) any later version",
    "gpl_any_3": "you can redistribute it and/or modify it under the terms of the GNU General Public "
    "License as published by the Free Software Foundation, either version 3 of the License, or (at your "
    "option) any later version",
    "bsd_grant": "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met",
    "bsd_source": "Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer",
    "bsd_binary": "Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided with "
    "the distribution",
    "bsd_endorse": "Neither the name of the copyright holder nor the names of its contributors may be used "
    "to endorse or promote products derived from this software without specific prior written permission",
    "mpl_subject": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "cc_by_nc_name": "Licensed under CC BY-NC 4.0",
    "cc_by_name": "Licensed under CC BY 4.0",
    "cc_by_sa_name": "Licensed under CC BY-SA 4.0",
    "cc_by_work": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "cc0_waiver": "To the extent possible under law, the author has waived all copyright and related or "
    "neighboring rights to this work",
    "unlicense": "This is free and unencumbered software released into the public domain",
}

# Licence, and the sentences that show it, in order. A longer rule wins over one that it begins with.
RULES = [
    ("MIT", ["mit_name"]),
    ("MIT", ["mit_licensed"]),
    ("MIT", ["mit_grant", "mit_notice"]),
    ("MIT", ["mit_title", "mit_grant", "mit_notice"]),
    ("MIT", ["mit_short_title", "mit_grant", "mit_notice"]),
    ("ISC", ["isc_grant"]),
    ("Apache-2.0", ["apache_name"]),
    ("Apache-2.0", ["apache_the_license", "apache_comply", "apache_as_is"]),
    ("GPL-3.0-only", ["gpl3_name"]),
    ("GPL-2.0-or-later", ["gpl_any_2"]),
    ("GPL-3.0-or-later", ["gpl_any_3"]),
    ("BSD-2-Clause", ["bsd_grant", "bsd_source", "bsd_binary"]),
    ("BSD-3-Clause", ["bsd_grant", "bsd_source", "bsd_binary", "bsd_endorse"]),
    ("MPL-2.0", ["mpl_subject"]),
    ("CC-BY-NC-4.0", ["cc_by_nc_name"]),
    ("CC-BY-4.0", ["cc_by_name"]),
    ("CC-BY-4.0", ["cc_by_work"]),
    ("CC-BY-SA-4.0", ["cc_by_sa_name"]),
    ("CC0-1.0", ["cc0_waiver"]),
    ("Unlicense", ["unlicense"]),
]

# Where a sentence may start or end: at a mark followed by white space, an empty line, or a line that
# starts with a capital. A listed sentence may run across them, since licence texts are wrapped.
_BREAK = r"[.;:!?]++(?=\s|$)|\n(?=[ \t\r]*+(?:\n|[ \t\r*#/-]*+\p{Lu}))"
_MARK = "\x01"

# Licences name their holder between these words: any name there counts as the listed sentence's.
_HOLDER = ("neither the name of", "nor the names of its contributors")
_HOLDER_NAMED = f"{_HOLDER[0]} the copyright holder {_HOLDER[1]}"


def _key(sentence: str) -> str:
    """Lower-case words and numbers, separated by single spaces."""
    return " ".join(re.findall(r"[^\W_]+", sentence.lower()))


def _sentences(text: Column) -> Column:
    """The listed sentences that a text holds, in order, one character for each."""
    codes = {_key(sentence): _code(name) for name, sentence in SENTENCES.items()}
    marked = F.lower(F.regexp_replace(text, _BREAK, _MARK))
    marked = F.regexp_replace(marked, rf"[^\p{{L}}\p{{N}}{_MARK}]+", " ")
    gap = f"[ {_MARK}]+"
    before, after = (gap.join(words.split()) for words in _HOLDER)
    marked = F.regexp_replace(marked, rf"{before}{gap}(?:(?!{after})[^ {_MARK}]++{gap}){{1,40}}+{after}", _HOLDER_NAMED)
    listed = "|".join(key.replace(" ", gap) for key in sorted(codes, key=len, reverse=True))
    found = F.regexp_extract_all(marked, F.lit(rf"(?:^|{_MARK})[ {_MARK}]*+({listed})(?= ?(?:{_MARK}|$))"), F.lit(1))
    known = F.create_map(*[F.lit(x) for pair in codes.items() for x in pair])
    return F.array_join(F.transform(found, lambda sentence: known[F.regexp_replace(sentence, gap, " ")]), "")


def _code(name: str) -> str:
    return chr(0x4E00 + list(SENTENCES).index(name))


def licences(docs: DataFrame) -> DataFrame:
    """The licences that each document states: doc_id, licence, and its number of statements.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Null and empty texts state
    nothing. Rows that repeat (the same doc_id and sentences) are counted as one document.
    """
    found = docs.select("doc_id", _sentences(F.col("text")).alias("found")).where("found != ''").distinct()
    # A rule is a short pattern over the whole sequence.
    rules = {"".join(map(_code, sentences)): name for name, sentences in RULES}
    pattern = "|".join(sorted(rules, key=len, reverse=True))
    names = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair])
    matched = found.select("doc_id", F.explode(F.regexp_extract_all("found", F.lit(pattern), F.lit(0))).alias("rule"))
    return matched.groupBy("doc_id", names[F.col("rule")].alias("licence")).agg(F.count("*").alias("statements"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that all documents state."""
    return licences(spark.read.parquet(os.path.join(data_dir, "documents.parquet")))
