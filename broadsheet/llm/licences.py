"""Licence notices in texts, with SQL functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.llm.spans import bind

#: The opening that all BSD licences share; listed only where nothing tells which one it is.
BSD = "BSD"
#: Notices by SPDX identifier, as their licences word them, and the phrases that tell them from similar ones.
TEMPLATES = [
    ("MIT", "Released under the MIT License.", []),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:", []),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0.", []),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0", []),
    (BSD, "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:", []),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License.", ["BSD 2"]),
    ("BSD-2-Clause", "in the documentation and/or other materials provided with the distribution. THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS", ["distribution. THIS"]),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License.", ["BSD 3"]),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.", []),
    ("ISC", "Released under the ISC License.", []),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.", []),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.", []),
    ("CC0-1.0", "Licensed under CC0 1.0.", ["CC0 1"]),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.", []),
]
for _licence, _name, _version in [("GPL-2.0", "GNU", "2"), ("GPL-3.0", "GNU", "3"), ("LGPL-2.1", "GNU Lesser", "2.1"), ("LGPL-3.0", "GNU Lesser", "3"), ("AGPL-3.0", "GNU Affero", "3")]:
    _telling = [f"{_name} General", f"version {_version}"]
    TEMPLATES += [
        (_licence, f"This work is licensed under the {_name} General Public License, version {_version}.", _telling),
        (f"{_licence}-or-later", f"This program is free software: you can redistribute it and/or modify it under the terms of the {_name} General Public License as published by the Free Software Foundation, either version {_version} of the License, or (at your option) any later version.", _telling),
    ]
for _short, _name in [("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"), ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")]:
    TEMPLATES += [
        (f"CC-{_short}-4.0", f"Licensed under CC {_short} 4.0.", [f"CC {_short} 4"]),
        (f"CC-{_short}-4.0", f"This work is licensed under a Creative Commons {_name} 4.0 International License.", [f"{_name} 4"]),
    ]
DICE = 0.8


def pair_row(text: Column) -> Column:
    """The pairs of neighbouring words in order, in lower case and without punctuation."""
    words = F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")
    return bind(words, lambda own: F.transform(F.slice(own, 1, F.size(own) - 1), lambda word, i: F.concat_ws(" ", word, own[i + 1])))


def find_licences(documents: DataFrame, least: float = DICE) -> DataFrame:
    """Add ``licences`` to the documents: structs ``licence, dice``, best match first.

    Every line, every paragraph and, for notices within longer lines, every
    run of words as long as a template is compared with it by the Dice
    coefficient of their word pairs.  A text that lacks too many of a
    template's pairs as a whole can't hold it and is not compared further.
    Each licence is listed once with its best score.  Null and empty texts
    have none.
    """
    notices = documents.sparkSession.createDataFrame(TEMPLATES, "licence string, notice string, telling array<string>")
    rows = notices.select("licence", pair_row(F.col("notice")).alias("row"), F.flatten(F.transform("telling", pair_row)).alias("telling")).collect()
    strings = lambda values: F.lit(values) if values else F.array().cast("array<string>")
    templates = F.array(*(F.struct(F.lit(row.licence).alias("licence"), strings(sorted(set(row.row))).alias("pairs"), strings(row.telling).alias("telling"), F.lit(len(row.row)).alias("length")) for row in rows))
    any_pair = F.lit(sorted({pair for row in rows for pair in row.row}))
    shared = lambda some, others: F.size(F.array_intersect(some, others))
    tells = lambda pairs, template: shared(template["telling"], pairs) == F.size(template["telling"])
    lines = lambda whole: F.array_union(F.split(whole, "\n"), F.when(whole.rlike(r"\n[^\n]"), F.split(whole, r"\n\s*\n")).otherwise(F.array().cast("array<string>")))

    def possible(common: Column) -> Column:
        enough = lambda template: shared(common, template["pairs"]) >= F.size(template["pairs"]) * (least / (2 - least)) - 1e-9
        return F.filter(templates, lambda template: enough(template) & tells(common, template))

    def best_match(template: Column, row: Column, pieces: Column) -> Column:
        dice = lambda pairs: F.when(tells(pairs, template), 2 * shared(pairs, template["pairs"]) / (F.size(pairs) + F.size(template["pairs"]))).otherwise(0.0)
        # the best run starts with a pair of the template
        runs = F.transform(row, lambda pair, i: F.when(F.array_contains(template["pairs"], pair), bind(F.array_distinct(F.slice(row, i + 1, template["length"])), dice)))
        return F.struct(F.greatest(F.array_max(runs), F.array_max(F.transform(pieces, dice))).alias("dice"), template["licence"].alias("licence"))

    none = F.array().cast("array<struct<dice:double,licence:string>>")
    whole = F.coalesce(F.col("text").cast("string"), F.lit(""))

    def matches(row: Column) -> Column:
        compare = lambda some: bind(F.transform(lines(whole), lambda text: F.array_distinct(pair_row(text))), lambda pieces: F.transform(some, lambda template: best_match(template, row, pieces)))
        found = bind(bind(F.array_intersect(row, any_pair), possible), lambda some: F.when(F.size(some) > 0, compare(some)).otherwise(none))
        return F.filter(found, lambda match: match["dice"] >= least)

    def best(own: Column) -> Column:
        known = lambda match, i: F.exists(F.slice(own, 1, i), lambda better: better["licence"] == match["licence"])
        vague = lambda match: (match["licence"] == BSD) & F.exists(own, lambda other: other["licence"].startswith("BSD-"))
        return F.filter(own, lambda match, i: ~known(match, i) & ~vague(match))

    return documents.withColumn("licences", bind(F.sort_array(bind(pair_row(whole), matches), asc=False), best))
