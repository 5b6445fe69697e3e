"""Recognise licences in documents by their sentences.

Each sentence of a text is normalised and looked up among known licence
sentences. Known sentences are cut at the same stops as the texts, so one with
a stop inside is found by its parts, which must follow each other. The
identifiers found, in the order of the text, are then matched against rules: a
licence is present when its sentences follow in order.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: How a notice names its licence.
NOTICE_FORMS = [
    "Licensed under {}",
    "Released under {}",
    "Distributed under {}",
    "This project is licensed under {}",
    "This software is licensed under {}",
    "This work is licensed under {}",
]

#: SPDX identifier of each licence, the identifier of its notices, and its names in them.
NOTICES = [
    ("MIT", "mit-notice", ["the MIT License"]),
    ("MIT-0", "mit-0-notice", ["the MIT No Attribution License", "MIT-0"]),
    ("Apache-2.0", "apache-2-notice", ["the Apache License, Version 2.0", 'the Apache License, Version 2.0 (the "License")', "the Apache License 2.0"]),
    ("GPL-2.0", "gpl-2-notice", ["the GNU General Public License, version 2", "the GNU General Public License v2.0", "the GPLv2"]),
    ("GPL-3.0", "gpl-3-notice", ["the GNU General Public License, version 3", "the GNU General Public License v3.0", "the GPLv3"]),
    ("LGPL-2.1", "lgpl-2.1-notice", ["the GNU Lesser General Public License, version 2.1", "the GNU Lesser General Public License v2.1", "the LGPLv2.1"]),
    ("LGPL-3.0", "lgpl-3-notice", ["the GNU Lesser General Public License, version 3", "the GNU Lesser General Public License v3.0", "the LGPLv3"]),
    ("AGPL-3.0", "agpl-3-notice", ["the GNU Affero General Public License, version 3", "the GNU Affero General Public License v3.0", "the AGPLv3"]),
    ("BSD-2-Clause", "bsd-2-notice", ["the BSD 2-Clause License", "the Simplified BSD License"]),
    ("BSD-3-Clause", "bsd-3-notice", ["the BSD 3-Clause License", "the New BSD License"]),
    ("0BSD", "0bsd-notice", ["the BSD Zero Clause License", "the Zero-Clause BSD License"]),
    ("ISC", "isc-notice", ["the ISC License"]),
    ("MPL-2.0", "mpl-2-name", ["the Mozilla Public License, version 2.0", "the Mozilla Public License 2.0"]),
    ("EPL-1.0", "epl-1-notice", ["the Eclipse Public License 1.0", "the Eclipse Public License v1.0"]),
    ("EPL-2.0", "epl-2-notice", ["the Eclipse Public License 2.0", "the Eclipse Public License v2.0"]),
    ("BSL-1.0", "boost-notice", ["the Boost Software License, Version 1.0", "the Boost Software License 1.0"]),
    ("Zlib", "zlib-notice", ["the zlib License"]),
    ("Unlicense", "unlicense-notice", ["the Unlicense"]),
    ("WTFPL", "wtfpl-notice", ["the WTFPL"]),
    ("Artistic-2.0", "artistic-2-notice", ["the Artistic License 2.0"]),
    ("EUPL-1.2", "eupl-notice", ["the EUPL", "the EUPL 1.2", "the European Union Public Licence 1.2"]),
    ("OFL-1.1", "ofl-notice", ["the SIL Open Font License, Version 1.1", "the SIL Open Font License 1.1"]),
    ("CDDL-1.0", "cddl-notice", ["the Common Development and Distribution License 1.0"]),
    ("PostgreSQL", "postgresql-notice", ["the PostgreSQL License"]),
    ("NCSA", "ncsa-notice", ["the University of Illinois/NCSA Open Source License"]),
    ("CC0-1.0", "cc0-notice", ["CC0 1.0", "CC0 1.0 Universal"]),
    ("CC-BY-4.0", "cc-by-4-notice", ["CC BY 4.0", "a Creative Commons Attribution 4.0 International License"]),
    ("CC-BY-SA-4.0", "cc-by-sa-4-notice", ["CC BY-SA 4.0", "a Creative Commons Attribution-ShareAlike 4.0 International License"]),
    ("CC-BY-NC-4.0", "cc-by-nc-4-notice", ["CC BY-NC 4.0", "a Creative Commons Attribution-NonCommercial 4.0 International License"]),
    ("CC-BY-ND-4.0", "cc-by-nd-4-notice", ["CC BY-ND 4.0", "a Creative Commons Attribution-NoDerivatives 4.0 International License"]),
    ("CC-BY-NC-SA-4.0", "cc-by-nc-sa-4-notice", ["CC BY-NC-SA 4.0", "a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"]),
]


def _notices(spdx: str, names: list[str]) -> list[str]:
    """Sentences that name a licence, and the tags that source files carry."""
    tags = [spdx, f"{spdx}-only", f"{spdx}-or-later"] if "GPL" in spdx else [spdx]
    return [form.format(name) for name in names for form in NOTICE_FORMS] + [f"SPDX-License-Identifier: {tag}" for tag in tags]


#: Sentences of the licences' own texts and grants by identifier.
TEXT_SENTENCES = {
    "mit-grant": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"
        " (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify,"
        " merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is"
        " furnished to do so, subject to the following conditions"
    ],
    "mit-notice-kept": [
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software"
    ],
    "isc-grant": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided"
        " that the above copyright notice and this permission notice appear in all copies"
    ],
    "bsd-grant": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following"
        " conditions are met"
    ],
    "bsd-source": [
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer"
    ],
    "bsd-binary": [
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer"
        " in the documentation and/or other materials provided with the distribution"
    ],
    "bsd-no-endorsement": [
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived"
        " from this software without specific prior written permission"
    ],
    "gpl-2-grant": [
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as"
        " published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version"
    ],
    "gpl-grant": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as"
        " published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version"
    ],
    "lgpl-2.1-grant": [
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License"
        " as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version"
    ],
    "lgpl-3-grant": [
        f"This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License"
        " as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version"
        for work in ("library", "program")
    ],
    "agpl-3-grant": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License"
        " as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version"
    ],
    "mit-0-grant": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"
        " (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify,"
        " merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is"
        " furnished to do so"
    ],
    "0bsd-grant": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    "boost-grant": [
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying"
        " documentation covered by this license (the \"Software\") to use, reproduce, display, distribute, execute, and transmit the"
        " Software, and to prepare derivative works of the Software, and to permit third-parties to whom the Software is furnished to do"
        " so, all subject to the following"
    ],
    "zlib-grant": [
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and"
        " redistribute it freely, subject to the following restrictions"
    ],
    "postgresql-grant": [
        "Permission to use, copy, modify, and distribute this software and its documentation for any purpose, without fee, and without a"
        " written agreement is hereby granted, provided that the above copyright notice and this paragraph and the following two"
        " paragraphs appear in all copies"
    ],
    "ncsa-grant": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"
        " (the \"Software\"), to deal with the Software without restriction, including without limitation the rights to use, copy, modify,"
        " merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is"
        " furnished to do so, subject to the following conditions"
    ],
    "apache-2-title": ["Apache License Version 2.0, January 2004", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"],
    "gpl-2-title": ["GNU General Public License Version 2, June 1991"],
    "gpl-3-title": ["GNU General Public License Version 3, 29 June 2007"],
    "lgpl-2.1-title": ["GNU Lesser General Public License Version 2.1, February 1999"],
    "lgpl-3-title": ["GNU Lesser General Public License Version 3, 29 June 2007"],
    "agpl-3-title": ["GNU Affero General Public License Version 3, 19 November 2007"],
    "mpl-2-title": ["Mozilla Public License Version 2.0"],
    "epl-1-title": ["Eclipse Public License - v 1.0"],
    "epl-2-title": ["Eclipse Public License - v 2.0"],
    "wtfpl-title": ["Do What The Fuck You Want To Public License Version 2, December 2004"],
    "artistic-2-title": ["The Artistic License 2.0"],
    "eupl-title": ["European Union Public Licence v. 1.2"],
    "ofl-title": ["SIL Open Font License Version 1.1 - 26 February 2007"],
    "cddl-title": ["Common Development and Distribution License (CDDL) Version 1.0"],
    "cc0-title": ["CC0 1.0 Universal"],
    "cc-by-4-title": ["Creative Commons Attribution 4.0 International Public License"],
    "cc-by-sa-4-title": ["Creative Commons Attribution-ShareAlike 4.0 International Public License"],
    "cc-by-nc-4-title": ["Creative Commons Attribution-NonCommercial 4.0 International Public License"],
    "cc-by-nd-4-title": ["Creative Commons Attribution-NoDerivatives 4.0 International Public License"],
    "cc-by-nc-sa-4-title": ["Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International Public License"],
    "mpl-2-notice": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "unlicense-grant": ["This is free and unencumbered software released into the public domain"],
}

#: All known sentences by identifier.
SENTENCES = {notice: _notices(spdx, names) for spdx, notice, names in NOTICES} | TEXT_SENTENCES

#: Licence, and the sentences of its text that must follow in this order. A rule that holds also hides the rules it extends.
TEXT_RULES = [
    ("MIT", ["mit-grant", "mit-notice-kept"]),
    ("MIT-0", ["mit-0-grant"]),
    ("ISC", ["isc-grant"]),
    ("0BSD", ["0bsd-grant"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-no-endorsement"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("GPL-2.0", ["gpl-2-grant"]),
    ("GPL-3.0", ["gpl-grant"]),
    ("LGPL-2.1", ["lgpl-2.1-grant"]),
    ("LGPL-3.0", ["lgpl-3-grant"]),
    ("AGPL-3.0", ["agpl-3-grant"]),
    ("BSL-1.0", ["boost-grant"]),
    ("Zlib", ["zlib-grant"]),
    ("PostgreSQL", ["postgresql-grant"]),
    ("NCSA", ["ncsa-grant"]),
    ("MPL-2.0", ["mpl-2-notice"]),
    ("Unlicense", ["unlicense-grant"]),
    ("Apache-2.0", ["apache-2-title"]),
    ("GPL-2.0", ["gpl-2-title"]),
    ("GPL-3.0", ["gpl-3-title"]),
    ("LGPL-2.1", ["lgpl-2.1-title"]),
    ("LGPL-3.0", ["lgpl-3-title"]),
    ("AGPL-3.0", ["agpl-3-title"]),
    ("MPL-2.0", ["mpl-2-title"]),
    ("EPL-1.0", ["epl-1-title"]),
    ("EPL-2.0", ["epl-2-title"]),
    ("WTFPL", ["wtfpl-title"]),
    ("Artistic-2.0", ["artistic-2-title"]),
    ("EUPL-1.2", ["eupl-title"]),
    ("OFL-1.1", ["ofl-title"]),
    ("CDDL-1.0", ["cddl-title"]),
    ("CC0-1.0", ["cc0-title"]),
    ("CC-BY-4.0", ["cc-by-4-title"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-4-title"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-4-title"]),
    ("CC-BY-ND-4.0", ["cc-by-nd-4-title"]),
    ("CC-BY-NC-SA-4.0", ["cc-by-nc-sa-4-title"]),
]

#: A notice is a rule of its own.
RULES = [(spdx, [notice]) for spdx, notice, _ in NOTICES] + TEXT_RULES

#: Where a sentence ends.
STOPS = r"(?<=[.:;!?])\s+"
#: A line break and the lines without letters or digits after it.
BLANK_LINES = r"\n(?:[^\p{L}\p{N}\n]*+\n)++"


def normalised(sentence: Column) -> Column:
    """Lower-case letters and digits with single spaces; list markers such as ``1.`` or ``*`` go."""
    bare = F.regexp_replace(sentence, r"^[^\p{L}\p{N}]*(?:\(?\d{1,2}[.)]\s+)?", "")
    return F.trim(F.regexp_replace(F.lower(bare), r"[^\p{L}\p{N}]+", " "))


def _openings(sentences: dict[str, list[str]]) -> str:
    """A line break before the first words of a known sentence, whatever marks a comment there."""
    firsts = {r"\s+".join(re.escape(w) for w in re.split(STOPS, text)[0].split()[:3]) for texts in sentences.values() for text in texts}
    return rf"\n(?=[^\p{{L}}\p{{N}}\n]*+(?:{'|'.join(sorted(firsts))}))"


def _units(sentence: Column, openings: str) -> Column:
    """A sentence as a whole, its paragraphs and its lines, each with its place in the sentence."""

    def unit(paragraph: Column, line: Column, text: Column) -> Column:
        return F.struct(paragraph.cast("int").alias("paragraph"), line.cast("int").alias("line"), text.alias("text"))

    def with_lines(paragraph: Column, i: Column) -> Column:
        lines = F.transform(F.split(paragraph, "\n"), lambda line, k: unit(i, k, line))
        return F.concat(F.array(unit(i, F.lit(-1), paragraph)), lines)

    whole = F.array(unit(F.lit(-1), F.lit(-1), sentence))
    paragraphs = F.split(sentence, f"{BLANK_LINES}|{openings}")
    return F.when(F.instr(sentence, "\n") == 0, whole).otherwise(F.concat(whole, F.flatten(F.transform(paragraphs, with_lines))))


def scan_licenses(docs: DataFrame, sentences: dict[str, list[str]] = SENTENCES, rules: list[tuple[str, list[str]]] = RULES) -> DataFrame:
    """Licences of each document that has any.

    Returns ``doc_id``, ``licenses`` (sorted names of the rules that hold) and
    ``sentence_ids`` (known sentences in text order). Sentences end at ``.``,
    ``:``, ``;``, ``!`` or ``?`` before white space, and at blank lines; line
    breaks inside them don't matter. A sentence may also begin on a new line
    below a title, and a notice on a line of its own is found there too.

    NULL and empty texts have no licence. Rows with equal id and text give one
    row. Documents with known sentences but no complete rule are left out.
    """
    spark = docs.sparkSession
    known = spark.createDataFrame([(name, i, text) for name, texts in sentences.items() for i, text in enumerate(texts)], "sentence_id string, wording int, sentence string")
    known = known.select("sentence_id", "wording", F.split("sentence", STOPS).alias("cut"))
    known = known.select("sentence_id", "wording", F.size("cut").alias("parts"), F.posexplode("cut").alias("part", "sentence"))
    known = known.withColumn("sentence_hash", F.xxhash64(normalised(F.col("sentence")))).drop("sentence")

    texts = docs.select(F.col("doc_id"), F.xxhash64("text").alias("text_hash"), F.col("text")).where("text is not null")
    by_sentence = texts.select("doc_id", "text_hash", F.posexplode(F.split("text", STOPS)).alias("place", "sentence"))
    units = by_sentence.select("doc_id", "text_hash", "place", F.explode(_units(F.col("sentence"), _openings(sentences))).alias("unit"))
    found = units.select("doc_id", "text_hash", "place", "unit.paragraph", "unit.line", F.xxhash64(normalised(F.col("unit.text"))).alias("sentence_hash"))
    found = found.join(F.broadcast(known), "sentence_hash")

    # The parts of a known sentence stand one after the other.
    begins = F.collect_set(F.when(F.col("part") == 0, F.struct("place", "paragraph", "line", "sentence_id")))
    found = found.groupBy("doc_id", "text_hash", "sentence_id", "wording", "parts", (F.col("place") - F.col("part")).alias("first")).agg(
        F.size(F.collect_set("part")).alias("there"), begins.alias("begins")
    )
    found = found.where("there = parts").select("doc_id", "text_hash", F.explode("begins").alias("begin"))

    in_order = F.array_sort(F.collect_set("begin"))
    found = found.groupBy("doc_id", "text_hash").agg(in_order.alias("begins"))
    # A notice that is both a line and the whole sentence counts once.
    is_new = lambda b, i: (i == 0) | (b["place"] != F.get("begins", i - 1)["place"]) | (b["sentence_id"] != F.get("begins", i - 1)["sentence_id"])
    found = found.select("doc_id", "text_hash", F.transform(F.filter("begins", is_new), lambda b: b["sentence_id"]).alias("sentence_ids"))
    path = F.concat(F.lit(" "), F.array_join("sentence_ids", "  "), F.lit(" "))
    holds = {i: path.like("%" + "%".join(f" {s} " for s in ids) + "%") for i, (_, ids) in enumerate(rules)}
    shown = []
    for i, (name, ids) in enumerate(rules):
        longer = [j for j, (_, other) in enumerate(rules) if len(other) > len(ids) and other[: len(ids)] == ids]
        only = holds[i]
        for j in longer:
            only = only & ~holds[j]
        shown.append(F.when(only, F.lit(name)))
    licenses = F.array_sort(F.array_distinct(F.array_compact(F.array(*shown))))
    return found.select("doc_id", licenses.alias("licenses"), "sentence_ids").where(F.size("licenses") > 0)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named or quoted in each of the ``documents``."""
    return scan_licenses(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
