"""Finds licence notices and licence texts by the Dice coefficient of word bigrams.

A text is read sentence by sentence, and a line break ends a sentence too. Each
sentence, and each run of sentences that may hold a longer licence text, is
normalised (lower case, letters and digits only) and compared to the known
wordings by twice the shared bigrams over the sum of both sizes. Two sets can
only reach a coefficient if neither is much larger than the other, which rules
out most wordings by size.

Runs are found by their telling bigrams: those of a copy lie as far from its start
as in the known wording, give or take what was added or left out before them.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable
from functools import cache
from itertools import pairwise
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trigrove.session import materialize

SIMILARITY = 0.75
TEXTS = Path(__file__).with_name("licence_texts")  # whole licences, each named by its SPDX identifier

# Usual wordings of licence notices, by SPDX identifier.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3"),
    ("MPL-2.0", "This work is licensed under the Mozilla Public License, version 2.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    # The same notices as whole sentences, as they stand in texts without line breaks.
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
                   "compliance with the License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            'documentation files (the "Software"), to deal in the Software without restriction, including without '
            "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
            "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met"),
]

# The headers that licences recommend for source files.
_GNU = ("This {what} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as "
        "published by the Free Software Foundation, either version {version} of the License, or (at your option) any "
        "later version. This {what} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even "
        "the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more details. "
        "You should have received a copy of the GNU {name} along with this {what}. If not, see https://www.gnu.org/licenses/")
HEADERS = [
    *((spdx, _GNU.format(what=what, name=name, version=version))
      for spdx, what, name, version in (
          ("GPL-2.0", "program", "General Public License", "2"),
          ("GPL-3.0", "program", "General Public License", "3"),
          ("LGPL-2.1", "library", "Lesser General Public License", "2.1"),
          ("LGPL-3.0", "library", "Lesser General Public License", "3"),
          ("AGPL-3.0", "program", "Affero General Public License", "3"))),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
                   "compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
                   'software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR '
                   "CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing "
                   "permissions and limitations under the License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
                "was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
]


@cache
def _wordings(similarity: float) -> list[dict]:
    """What to compare with: all notices, headers and whole texts with their distinct bigrams.

    A passage that reaches the similarity holds at least ``similarity / (2 -
    similarity)`` of a wording's bigrams. ``telling`` are a long wording's
    longer bigrams, which are rare elsewhere, with the place of each; at least
    ``needed`` of them are in such a passage.
    """
    found = []
    whole = [(path.stem, path.read_text("utf-8")) for path in sorted(TEXTS.glob("*.txt"))]
    for licence, text in [*NOTICES, *HEADERS, *whole]:
        words = [w for w in re.split(r"[\W_]+", text.lower()) if w]
        places: dict[str, int] = {}
        for at, pair in enumerate(pairwise(words)):
            places.setdefault(" ".join(pair), at)
        count = len(places)
        telling = sorted(places, key=lambda p: (-len(p), p))[:count if count <= 20 else 3 * count // 4]
        needed = math.ceil(similarity * count / (2 - similarity) - 1e-9) - (count - len(telling))
        found.append({"licence": licence, "length": len(words), "pairs": list(places), "telling": telling,
                      "places": [places[p] for p in telling], "needed": max(1, needed)})
    return found


def _texts(values: list) -> Column:
    """A constant array of strings without line breaks."""
    return F.split(F.lit("\n".join(map(str, values))), "\n")


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _neighbours(items: Column, join: Callable[[Column, Column], Column]) -> Column:
    """``join`` of every two neighbours; a single item is its own neighbour."""
    return _with(items, lambda x: F.zip_with(F.slice(x, 1, F.greatest(F.size(x) - 1, F.lit(1))),
                                             F.slice(x, 2 - (F.size(x) == 1).cast("int"), F.greatest(F.size(x) - 1, F.lit(1))),
                                             join))


def _bigrams(text: Column) -> Column:
    """The distinct pairs of neighbouring words."""
    return F.array_distinct(_neighbours(_words(text), lambda a, b: F.concat_ws(" ", a, b)))


def _candidates(docs: DataFrame, wordings: list[dict]) -> DataFrame:
    """The texts with enough telling bigrams of any wording: (key, id, sentences)."""
    telling = ",".join(f"'{p}'" for p in sorted({p for w in wordings for p in w["telling"]}))
    known = F.array(*[F.struct(_texts(w["telling"]).alias("telling"), F.lit(w["needed"]).alias("needed")) for w in wordings])
    held = docs.withColumn("pairs", _bigrams(F.col("text")))
    enough = F.exists(F.array(F.expr(f"filter(pairs, p -> p in ({telling}))")), lambda held: F.exists(
        known, lambda w: (F.size(held) >= w["needed"]) & (F.size(F.array_intersect(w["telling"], held)) >= w["needed"])))
    # Written once, so that every text keeps its key.
    return materialize(held.where(enough).select(F.monotonically_increasing_id().alias("key"), "id", F.split(
        "text", r"\n|(?<=[.!?])\s+").alias("sentences")), "licence-candidates")


def _runs(found: DataFrame, wordings: list[dict]) -> DataFrame:
    """Runs of several sentences that may hold a wording: (key, first, last)."""
    known = F.array(*[F.struct(F.lit(i).alias("wording"), F.lit(w["length"]).alias("length"), F.lit(w["needed"]).alias("needed"),
                               F.arrays_zip(_texts(w["telling"]).alias("pair"), _texts(w["places"]).cast("array<int>").alias("place"))
                               .alias("telling")) for i, w in enumerate(wordings)])
    telling = (found.sparkSession.range(1).select(F.inline(known))
               .select("wording", "length", "needed", F.inline("telling").alias("pair", "place")))
    words = F.flatten(F.transform("sentences", lambda s, i: F.transform(_words(s), lambda w: F.struct(
        i.alias("sentence"), w.alias("word")))))
    pairs = _neighbours(words, lambda a, b: F.struct(
        F.concat_ws(" ", a["word"], b["word"]).alias("pair"), a["sentence"].alias("first"), b["sentence"].alias("last")))
    hits = (found.select("key", F.posexplode(pairs).alias("at", "hit")).select("key", "at", "hit.*")
            .join(F.broadcast(telling), "pair").withColumn("start", F.col("at") - F.col("place")))
    # Starts are gathered in overlapping bands: narrow ones keep neighbouring copies apart, wide ones bear long insertions.
    bands = F.array(*[F.struct(width.alias("width"), (F.floor(F.col("start") / width) - back).alias("band"))
                      for width in (F.greatest(F.lit(2), F.floor(F.col("length") / 8)), F.col("length").cast("long"))
                      for back in (0, 1)])
    return (hits.select("key", "wording", "needed", "first", "last", F.inline(bands))
            .groupBy("key", "wording", "needed", "width", "band")
            .agg(F.count("*").alias("n"), F.min("first").alias("first"), F.max("last").alias("last"))
            .where("n >= needed and last > first").select("key", "first", "last").distinct())


def find_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 similarity: float = SIMILARITY) -> DataFrame:
    """The licence notices and texts in each text: (id_col, sentence, licence, similarity, notice).

    ``sentence`` counts the text's sentences from 0 and is the first one of the
    ``notice``, which has a line for each of its sentences. A sentence counts
    once, for the passage that shares most with a wording; a passage counts for
    the most similar wording; of equals, the first by identifier. Texts that are
    null, empty or without a notice give no row.
    """
    wordings = _wordings(similarity)
    found = _candidates(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), wordings)
    single = found.select("key", "id", F.posexplode("sentences").alias("first", "notice")).withColumn("last", F.col("first"))
    longer = found.join(_runs(found, wordings), "key").select("key", "id", "first", "last", F.array_join(
        F.slice("sentences", F.col("first") + 1, F.col("last") - F.col("first") + 1), "\n").alias("notice"))
    known = F.array(*[F.struct(F.lit(w["licence"]).alias("licence"), _texts(w["pairs"]).alias("pairs")) for w in wordings])

    def best(pairs: Column) -> Column:
        size = F.size(pairs)
        # Even if the smaller set lay within the larger, the coefficient would be 2 * smaller / (both).
        near = F.filter(known, lambda w: 2 * F.least(size, F.size(w["pairs"])) >= similarity * (size + F.size(w["pairs"])))
        return F.array_min(F.transform(near, lambda w: _with(F.size(F.array_intersect(pairs, w["pairs"])), lambda shared: F.struct(
            (-2 * shared / (size + F.size(w["pairs"]))).alias("distance"), w["licence"].alias("licence"), shared.alias("shared")))))

    passages = single.unionByName(longer).select("key", "id", "first", "last", "notice", F.explode(F.filter(
        F.array(_with(_bigrams(F.col("notice")), best)), lambda b: b["distance"] <= -similarity)).alias("best"))
    ranked = passages.groupBy("key").agg(F.first("id").alias("id"), F.sort_array(F.collect_list(F.struct(
        (-F.col("best.shared")).alias("order"), "best.distance", "first", "last", "best.licence", "notice"))).alias("all"))
    kept = F.aggregate("all", F.slice("all", 1, 0), lambda kept, p: F.when(
        F.exists(kept, lambda k: (k["first"] <= p["last"]) & (p["first"] <= k["last"])), kept).otherwise(F.concat(kept, F.array(p))))
    return (ranked.select("id", F.explode(kept).alias("p"))
            .select(F.col("id").alias(id_col), F.col("p.first").alias("sentence"), "p.licence",
                    (-F.col("p.distance")).alias("similarity"), "p.notice"))
