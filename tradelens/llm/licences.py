"""Licence recognition from sentences.

Licence notices are worded sentence by sentence from a small stock (German et
al., "A Sentence-matching Method for Automatic License Identification of Source
Code Files", 2010). Each sentence of a text is normalised and looked up among
the known licence sentences; a text then is the sequence of the identifiers
found. Ordered rules turn sequences into licences: every rule takes the
identifiers that it matches out of the sequence, so specific licences come
before the general ones that share their sentences. What no rule takes is
reported as it is, for review.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.common import read, staged

#: Normalised licence sentences and their identifiers, in the pieces that SENTENCE_END leaves.
#: ``#`` stands for a version number, ``@`` for the names of holders and authors.
SENTENCES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions": "MitGrant",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software": "MitNotice",
    "the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement": "MitWarranty",
    "in no event shall @ be liable for any claim damages or other liability whether in an action of contract tort or otherwise arising from out of or in connection with the software or the use or other dealings in the software": "MitLiability",
    "released under the mit license": "MitRef",
    "licensed under the mit license": "MitRef",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies": "IscGrant",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "BsdGrant",
    "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer": "BsdSource",
    "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution": "BsdBinary",
    "neither the name of @ nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission": "BsdNames",
    "neither the name of @ nor the names of contributors may be used to endorse or promote products derived from this software without specific prior written permission": "BsdNames",
    "the name of @ may not be used to endorse or promote products derived from this software without specific prior written permission": "BsdNames",
    "all advertising materials mentioning features or use of this software must display the following acknowledgement": "BsdAdvertising",
    "this software is provided by @ as is and any express or implied warranties including but not limited to the implied warranties of merchantability and fitness for a particular purpose are disclaimed": "BsdWarranty",
    "in no event shall @ be liable for any direct indirect incidental special exemplary or consequential damages including but not limited to procurement of substitute goods or services": "BsdLiability",
    "the software is provided as is and the author disclaims all warranties with regard to this software including all implied warranties of merchantability and fitness": "IscWarranty",
    "permission is granted to anyone to use this software for any purpose including commercial applications and to alter it and redistribute it freely subject to the following restrictions": "ZlibGrant",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted": "ZeroBsdGrant",
    "distributed under the boost software license version #": "BoostRef",
    "licensed under the eclipse public license version #": "EclipseRef",
    "licensed under the bsd # clause license": "BsdRef",
    "licensed under the apache license version #": "ApacheRef",
    "licensed under the apache license version # the license": "ApacheRef",
    "you may not use this file except in compliance with the license": "ApacheComply",
    "you may obtain a copy of the license at": "ApacheCopy",
    "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis without warranties or conditions of any kind either express or implied": "ApacheWarranty",
    "see the license for the specific language governing permissions and limitations under the license": "ApacheSee",
    "licensed under the gnu affero general public license version #": "AgplRef",
    "licensed under the gnu lesser general public license version #": "LgplRef",
    "licensed under the gnu general public license version #": "GplRef",
    "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation": "GplTerms",
    "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version # of the license or at your option any later version": "GplLater",
    "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation version # of the license": "GplOnly",
    "you can redistribute it and or modify it under the terms of the gnu general public license version # as published by the free software foundation": "GplOnly",
    "you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation": "LgplTerms",
    "you can redistribute it and or modify it under the terms of the gnu library general public license as published by the free software foundation": "LgplTerms",
    "you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation either version # of the license or at your option any later version": "LgplLater",
    "you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation version # of the license": "LgplOnly",
    "you can redistribute it and or modify it under the terms of the gnu lesser general public license version # as published by the free software foundation": "LgplOnly",
    "you can redistribute it and or modify it under the terms of the gnu affero general public license as published by the free software foundation": "AgplTerms",
    "you can redistribute it and or modify it under the terms of the gnu affero general public license as published by the free software foundation either version # of the license or at your option any later version": "AgplLater",
    "you can redistribute it and or modify it under the terms of the gnu affero general public license as published by the free software foundation version # of the license": "AgplOnly",
    "either version # of the license or at your option any later version": "GnuLater",
    "version # of the license": "GnuOnly",
    "this program is distributed in the hope that it will be useful but without any warranty": "GnuHope",
    "this library is distributed in the hope that it will be useful but without any warranty": "GnuHope",
    "without even the implied warranty of merchantability or fitness for a particular purpose": "GnuWarranty",
    "see the gnu general public license for more details": "GnuSee",
    "see the gnu lesser general public license for more details": "GnuSee",
    "see the gnu affero general public license for more details": "GnuSee",
    "see the gnu library general public license for more details": "GnuSee",
    "this source code form is subject to the terms of the mozilla public license v #": "MplRef",
    "licensed under cc by #": "CcBy",
    "licensed under cc by sa #": "CcBySa",
    "licensed under cc by nc #": "CcByNc",
    "licensed under cc by nd #": "CcByNd",
    "licensed under a creative commons attribution # international license": "CcBy",
    "licensed under a creative commons attribution sharealike # international license": "CcBySa",
    "licensed under a creative commons attribution noncommercial # international license": "CcByNc",
    "this is free and unencumbered software released into the public domain": "Unlicense",
    "all rights reserved": "AllRights",
}

#: The end of the GNU notices.
GNU_END = ["GnuHope?", "GnuWarranty?", "GnuSee?"]
BSD_END = ["BsdWarranty?", "BsdLiability?"]
#: Licence and the identifiers that show it, in order; those with ``?`` may be missing, one with ``!`` must not follow.
#: The first rules look first. ``{}`` stands for the first version in the sentences.
RULES = [
    ("{}", ["Declared"]),
    ("MIT", ["MitGrant", "MitNotice", "MitWarranty?", "MitLiability?"]),
    ("MIT", ["MitRef"]),
    ("ISC", ["IscGrant", "IscWarranty?"]),
    ("0BSD", ["ZeroBsdGrant", "IscWarranty?"]),
    ("BSD-4-Clause", ["BsdGrant", "BsdSource", "BsdBinary", "BsdAdvertising", "BsdNames", *BSD_END]),
    ("BSD-3-Clause", ["BsdGrant", "BsdSource", "BsdBinary", "BsdNames", *BSD_END]),
    ("BSD-2-Clause", ["BsdGrant", "BsdSource", "BsdBinary", "BsdAdvertising!", "Condition!", *BSD_END]),
    ("BSD-{}-Clause", ["BsdRef"]),
    ("Zlib", ["ZlibGrant"]),
    ("BSL-{}", ["BoostRef"]),
    ("EPL-{}", ["EclipseRef"]),
    ("Apache-{}", ["ApacheRef", "ApacheComply", "ApacheCopy", "ApacheWarranty", "ApacheSee"]),
    ("Apache-{}", ["ApacheRef"]),
    *[(f"{short}-{{}}-{which}", [*names, *GNU_END]) for short, family in (("GPL", "Gpl"), ("LGPL", "Lgpl"), ("AGPL", "Agpl")) for which, names in (
        ("or-later", [f"{family}Later"]), ("or-later", [f"{family}Terms", "GnuLater"]), ("only", [f"{family}Only"]), ("only", [f"{family}Terms", "GnuOnly"]))],
    ("GPL-{}", ["GplRef"]),
    ("LGPL-{}", ["LgplRef"]),
    ("AGPL-{}", ["AgplRef"]),
    ("MPL-{}", ["MplRef"]),
    ("CC-BY-NC-{}", ["CcByNc"]),
    ("CC-BY-ND-{}", ["CcByNd"]),
    ("CC-BY-SA-{}", ["CcBySa"]),
    ("CC-BY-{}", ["CcBy"]),
    ("Unlicense", ["Unlicense"]),
]

VERSION = r"\b\d+(?:\.\d+)*\b"
#: A sentence ends at one of these marks before white space, unless it abbreviates a word or a name, or at an empty line.
SENTENCE_END = r"(?<=[.:;!?])(?<!\b(?:[A-Za-z]|Inc|Ltd|Corp|Co)\.)\s+|\n\s*\n"
#: Every known sentence has one of these words.
HINT = r"(?i)licen[cs]e|permi|copyright|redistribut|warrant|rights reserved|public domain|contributors|advertising|be liable|endorse"
#: A line that declares its licence by name: an expression of identifiers.
DECLARED = r"SPDX-License-Identifier:[ \t]*\(?([A-Za-z0-9][\w.+-]*(?: (?:AND|OR|WITH) [A-Za-z0-9][\w.+-]*)*)"
#: Where names of holders, authors and organisations stand.
NAMES = r"^(neither the name of|the name of|this software is provided by|in no event shall) .+? (nor the names of|may not be used to|as is|be liable)\b"
#: What leads up to a plain reference to a licence, and what may follow it.
REFERENCE = r"^(?:this \w+ is )?(licensed under .+?|released under .+?|distributed under .+?)(?: see .*)?$"
#: A condition of this kind changes the licence, also if its wording is unknown.
CONDITION = r"\b(?:endorse or promote|advertising materials)\b"


def _normalised(sentence: Column) -> Column:
    """Lower case, version numbers as ``#``, names as ``@``, every run of other marks as one space."""
    words = F.trim(F.regexp_replace(F.regexp_replace(F.translate(F.lower(sentence), "#", " "), VERSION, "#"), "[^a-z#]+", " "))
    return F.regexp_replace(F.regexp_replace(words, NAMES, "$1 @ $2"), REFERENCE, "$1")


def _identifier(sentence: Column) -> Column:
    """The identifier of the sentence or, where a line without a full stop runs into it, of its last line."""
    known = F.create_map(*[F.lit(x) for pair in SENTENCES.items() for x in pair])
    whole = _normalised(sentence)
    return F.coalesce(F.when(sentence.rlike(DECLARED), F.lit("Declared")), F.element_at(known, whole),
                      F.element_at(known, _normalised(F.substring_index(sentence, "\n", -1))), F.when(whole.rlike(CONDITION), F.lit("Condition")))


def _keyed(documents: DataFrame) -> DataFrame:
    """The texts under a key that tells them apart, also with a repeated or null id."""
    return documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).withColumns(
        {"owner": F.coalesce("doc_id", F.lit(-1 << 63)), "digest": F.xxhash64("text")})


def licence_sentences(documents: DataFrame) -> DataFrame:
    """(owner, digest, sequence): per text with licence sentences their identifiers and versions, as `` Id@2.0`` in order."""
    # A declared name follows a colon, where a sentence would end.
    text = F.regexp_replace("text", r"(?<=SPDX-License-Identifier:)[ \t]+", "")
    hinted = F.filter(F.split(text, SENTENCE_END), lambda sentence: sentence.rlike(HINT))
    sentences = _keyed(documents).select("owner", "digest", F.posexplode(hinted).alias("place", "sentence")).withColumn(
        "identifier", _identifier(F.col("sentence"))).where(F.col("identifier").isNotNull())
    version = F.when(F.col("identifier") == "Declared", F.translate(F.regexp_extract("sentence", DECLARED, 1), " ", "_")).otherwise(
        F.regexp_extract("sentence", VERSION, 0))
    return sentences.select("owner", "digest", F.struct("place", F.concat(F.lit(" "), "identifier", F.lit("@"), version).alias("mark")).alias("s")).distinct().groupBy(
        "owner", "digest").agg(F.array_join(F.transform(F.sort_array(F.collect_list("s")), lambda s: s.mark), "").alias("sequence"))


def _by_rules(found: DataFrame) -> DataFrame:
    """Adds ``licences``; ``rest`` keeps the identifiers that no rule takes."""
    found = found.withColumns({"rest": F.col("sequence"), "licences": F.array().cast("array<string>")})
    for licence, identifiers in RULES:
        pattern = "".join(f"(?: {name[:-1]}@\\S*)?" if name.endswith("?") else f"(?! {name[:-1]}@)" if name.endswith("!") else f" {name}@\\S*"
                          for name in identifiers) + "(?= |$)"
        taken = F.regexp_extract_all("rest", F.lit(pattern), F.lit(0))
        found = found.withColumns({"licences": F.concat("licences", F.transform(taken, _named(licence))), "rest": F.regexp_replace("rest", pattern, "")})
    return found


def _named(licence: str):
    return lambda taken: F.replace(F.lit(licence), F.lit("{}"), F.translate(F.regexp_extract(taken, r"@(\w\S*)", 1), "_", " "))


def licences(documents: DataFrame) -> DataFrame:
    """Licences of every row of ``documents``.

    Returns ``doc_id``, ``licences`` (names in alphabetical order, joined by
    commas), ``n_sentences`` (licence sentences found) and ``unexplained`` (the
    identifiers that no rule takes). Null, empty and other texts without licence
    sentences get empty strings and 0. Repeated rows are all returned and read
    alike; null ids stay null; other columns are ignored.
    """
    found = staged(_by_rules(staged(licence_sentences(documents), "licence-sentences")), "licences")
    return _keyed(documents).drop("text").join(found, ["owner", "digest"], "left").select(
        "doc_id", F.coalesce(F.array_join(F.array_sort(F.array_distinct("licences")), ","), F.lit("")).alias("licences"),
        F.coalesce(F.size(F.split("sequence", "@")) - 1, F.lit(0)).cast("long").alias("n_sentences"),
        F.coalesce(F.trim(F.regexp_replace("rest", r"@\S*", "")), F.lit("")).alias("unexplained"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences of every document."""
    return licences(read(spark, data_dir, "documents"))
