"""Recognition of licence texts by their sentences."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.common import ascii_lower, bind, table

#: Sentences of licence notices, normalised as in ``sentences``. Places are part of the results: add new ones at the end.
SENTENCES = [
    "released under the mit license",
    "licensed under the mit license",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "licensed under the apache license version 2 0",
    "licensed under the apache license version 2 0 the license",
    "you may not use this file except in compliance with the license",
    "you may obtain a copy of the license at",
    "this work is licensed under the gnu general public license version 3",
    "is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version",
    "is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 2 of the license or at your option any later version",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "licensed under cc by nc 4 0",
    "this work is licensed under a creative commons attribution 4 0 international license",
    "licensed under cc by 4 0",
    "is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation either version 3 of the license or at your option any later version",
    "is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation either version 2 1 of the license or at your option any later version",
    "is free software you can redistribute it and or modify it under the terms of the gnu affero general public license as published by the free software foundation either version 3 of the license or at your option any later version",
    "this source code form is subject to the terms of the mozilla public license v 2 0",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "this work is licensed under the creative commons attribution 4 0 international license",
    "this work is licensed under a creative commons attribution noncommercial 4 0 international license",
    "this work is licensed under the creative commons attribution noncommercial 4 0 international license",
    "is licensed under the mit license see the license file for details",
    "is licensed under the mit license see the license license file for details",
    "is licensed under the apache license version 2 0 see the license file for details",
    "is licensed under the apache license 2 0 see the license file for details",
    "is free software you can redistribute it and or modify it under the terms of the gnu general public license version 2 as published by the free software foundation",
    "this work is licensed under a creative commons attribution sharealike 4 0 international license",
    "this work is licensed under the creative commons attribution sharealike 4 0 international license",
    "licensed under cc by sa 4 0",
    "this is free and unencumbered software released into the public domain",
    "apache license version 2 0 january 2004",
    "gnu general public license version 3 29 june 2007",
    "gnu general public license version 2 june 1991",
]

#: Licence, and the sentences (places in SENTENCES, from 1) that must follow each other; longer rules first.
RULES = [
    ("MIT", [3, 4]), ("MIT", [1]), ("MIT", [2]), ("Apache-2.0", [6, 7, 8]), ("Apache-2.0", [5]),
    ("GPL-3.0", [9]), ("GPL-3.0", [10]), ("GPL-2.0", [11]), ("BSD-3-Clause", [12, 13]), ("BSD-2-Clause", [12]),
    ("CC-BY-NC-4.0", [14]), ("CC-BY-4.0", [15]), ("CC-BY-4.0", [16]),
    ("LGPL-3.0", [17]), ("LGPL-2.1", [18]), ("AGPL-3.0", [19]), ("MPL-2.0", [20]), ("ISC", [21]), ("ISC", [22]),
    ("CC-BY-4.0", [23]), ("CC-BY-NC-4.0", [24]), ("CC-BY-NC-4.0", [25]),
    ("MIT", [26]), ("MIT", [27]), ("Apache-2.0", [28]), ("Apache-2.0", [29]), ("GPL-2.0-only", [30]),
    ("CC-BY-SA-4.0", [31]), ("CC-BY-SA-4.0", [32]), ("CC-BY-SA-4.0", [33]), ("Unlicense", [34]),
    ("Apache-2.0", [35]), ("GPL-3.0", [36]), ("GPL-2.0", [37]),
]

#: Short statements, which count only as a whole sentence. The others are known by their words wherever they stand.
STATEMENTS = {1, 2, 5, 9, 14, 15, 16, 23, 24, 25, 31, 32, 33}

#: Each sentence above has one of these.
_HINT = "(?i)licen[sc]e|permission|redistribution|copyright|public domain"

#: A licence named by its SPDX identifier, alone on the tag's line; an expression such as ``MIT OR Apache-2.0`` names several.
_TAG = r"(?m)SPDX-License-Identifier:[ \t]*([A-Za-z0-9.+() -]*[A-Za-z0-9.+)])"

#: Marks that begin or end a comment, at the start of a line.
_COMMENT = r"(?m)^[ \t]*(?:/\*+|\*+/?|//+!?|#+|--+|;+|%+|<!--)[ \t]*"


def sentences(text: Column) -> Column:
    """Sentences in lower case with runs of other signs than letters and digits as one space.

    They end at ``.``, ``!``, ``?``, ``:`` or ``;`` before white space, at
    empty lines, and at a line end before a capital or at the end of the text;
    other line ends are wrapped lines. Comment marks at line starts don't count.
    """
    parts = F.split(F.regexp_replace(text, _COMMENT, ""), r"(?<=[.!?:;])\s+|\n\s*\n|\n(?=\p{Lu})")
    return F.transform(parts, lambda s: F.btrim(F.regexp_replace(ascii_lower(s), r"[^\p{L}\p{N}]+", " ")))


def _known_sentences() -> str:
    """A pattern for the known sentences in a text whose sentences stand between bars.

    Notices are wrapped and punctuated in many ways, so a bar may stand between any two of their words.
    """
    whole = [s for i, s in enumerate(SENTENCES, 1) if i in STATEMENTS]
    spread = [s.replace(" ", "[ |]+") for i, s in enumerate(SENTENCES, 1) if i not in STATEMENTS]
    return rf"(?<=\|)(?:{'|'.join(whole)})(?=\|)|(?<=[ |])(?:{'|'.join(spread)})(?=[ |])"


def find_licenses(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` plus ``sentence_ids`` (the known licence sentences, in order) and ``licenses`` (names, sorted).

    A rule matches where its sentences follow each other among the known ones;
    other sentences in between don't matter. A sequence that a rule has
    matched isn't read again by a later rule, so a full text beats its parts.
    Licences named by an SPDX tag are added under the name that it gives. All is one pass over the rows without a shuffle. Texts without any known
    sentence, null and empty ones have two empty arrays. Columns of these names
    are replaced.
    """
    known = F.array(*[F.lit(s) for s in SENTENCES])
    barred = F.concat(F.lit("|"), F.array_join(sentences(F.col(text_col)), "|"), F.lit("|"))
    found = F.transform(F.regexp_extract_all(barred, F.lit(_known_sentences()), F.lit(0)),
                        lambda s: F.array_position(known, F.regexp_replace(s, r"[ |]+", " ")).cast("int"))
    ids = F.when(F.col(text_col).rlike(_HINT), found).otherwise(F.array().cast("array<int>"))
    out = docs.drop("sentence_ids", "licenses", "_left").withColumn(
        "sentence_ids", F.coalesce(ids, F.array().cast("array<int>")))
    state = F.struct(F.concat(F.lit(","), F.array_join(F.transform("sentence_ids", lambda i: F.concat(i.cast("string"), F.lit(","))), ","), F.lit(",")).alias("left"),
                     F.array().cast("array<string>").alias("names"))
    rules = F.array(*[F.struct(F.lit(name).alias("name"), F.lit("".join(f",{i}," for i in ids)).alias("ids"))
                      for name, ids in RULES])
    matched = F.aggregate(
        rules, state,
        lambda s, r: F.when(F.contains(s["left"], r["ids"]), F.struct(
            F.replace(s["left"], r["ids"], F.lit(",/,")).alias("left"),
            F.array_append(s["names"], r["name"]).alias("names"))).otherwise(s),
        lambda s: F.array_sort(F.array_distinct(s["names"])))
    stated = F.when(F.size("sentence_ids") > 0, matched).otherwise(F.array().cast("array<string>"))
    tags = F.flatten(F.transform(F.regexp_extract_all(F.col(text_col), F.lit(_TAG), F.lit(1)),
                                 lambda tag: F.split(F.regexp_replace(tag, r"[()]| WITH [A-Za-z0-9.+-]+", ""), " (?:AND|OR) ")))
    tagged = F.when(F.contains(text_col, F.lit("SPDX-License-Identifier:")), F.transform(tags, lambda t: F.btrim(t)))
    return out.withColumn("licenses", F.array_sort(F.array_union(stated, F.coalesce(tagged, F.array().cast("array<string>")))))


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that each document states, with the sentences that say so."""
    return find_licenses(table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")
