"""License notices in texts, found by MinHash bands and confirmed by containment.

Everything runs in Spark's own functions. Texts and templates are cut into
overlapping windows of a few word shingles. Each band hashes a window to its
smallest shingle under one permutation; a text window and a template window
with equal bands make the template a candidate. A candidate is reported if
the text holds enough of the template's shingles.

Short declarations such as ``SPDX-License-Identifier: MIT``, ``License: MIT``
or ``licensed under GPLv3`` have too few words for a shingle. Each is written
out as a sentence at the end of its text, which then matches like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.words import texts_of

SHINGLE_WORDS = 5
# A shingle lies in up to two windows of four. It is a band's smallest with
# probability 1/4 at least, so 32 bands miss it with (3/4)**32 < 0.0002.
WINDOW, STEP, BANDS = 4, 2, 32
CONTAINED = 0.8

# Passages of the licences' own texts and headers, and their names as notices give them. A licence whose
# header differs from another's in one word has passages in which that word is in over a fifth of the shingles.
NOTICES = {
    "0BSD": ["with or without fee is hereby granted. The software is provided as is",
             "the BSD Zero Clause License", "the Zero-Clause BSD License"],
    "Apache-2.0": ["Apache License, Version 2.0", "the Apache License 2.0", "the Apache 2.0 License",
                   "apache.org/licenses/LICENSE-2.0"],
    "Artistic-2.0": ["the Artistic License 2.0", "Artistic License, Version 2.0"],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted",
            "the BSD 2-Clause License", "the BSD 3-Clause License", "under a BSD-style license"],
    "BSL-1.0": ["Boost Software License, Version 1.0", "the Boost Software License 1.0"],
    "CC0-1.0": ["Creative Commons CC0 1.0", "Creative Commons Zero v1.0 Universal", "creativecommons.org/publicdomain/zero/1.0",
                "waived all copyright and related or neighboring rights to this work",
                *(f"{before} CC0 1.0 Universal" for before in ("under", "with", "the")),
                *(f"{verb} under CC0 1.0" for verb in ("licensed", "released", "available"))],
    "EPL-2.0": ["Eclipse Public License 2.0", "Eclipse Public License v2.0", "Eclipse Public License, version 2.0"],
    "EUPL-1.2": ["European Union Public Licence 1.2", "European Union Public Licence v1.2", "the EUPL, Version 1.2"],
    "GFDL": ["under the terms of the GNU Free Documentation License"],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
            "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies"],
    "MIT": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files"],
    "MPL-2.0": ["subject to the terms of the Mozilla Public License, v. 2.0", "Mozilla Public License 2.0",
                "Mozilla Public License, version 2.0"],
    "OFL-1.1": ["SIL Open Font License, Version 1.1", "SIL Open Font License 1.1"],
    "Unlicense": ["This is free and unencumbered software released into the public domain"],
    "WTFPL": ["Do What The Fuck You Want To Public License"],
    "Zlib": ["Permission is granted to anyone to use this software for any purpose, including commercial applications, "
             "and to alter it and redistribute it freely"],
}
for _name, _title, _version in [("GPL-2.0", "", "2"), ("GPL-3.0", "", "3"), ("LGPL-2.1", "Lesser ", "2.1"),
                                ("LGPL-3.0", "Lesser ", "3"), ("AGPL-3.0", "Affero ", "3")]:
    _gnu = f"GNU {_title}General Public License"
    NOTICES[_name] = [
        f"terms of the {_gnu} as published by the Free Software Foundation, either version {_version} of the License",
        f"terms of the {_gnu} as published by the Free Software Foundation; version {_version} of the License",
        f"{_gnu}, version {_version}", f"{_gnu} v{_version}", f"version {_version} of the {_gnu}"]
for _short, _long in [("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
                      ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                      ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")]:
    for _version in ("3.0", "4.0"):
        NOTICES[f"CC-{_short}-{_version}"] = [
            f"Creative Commons {_long} {_version}", f"creativecommons.org/licenses/{_short}/{_version}",
            *([f"{_verb} under CC {_short} {_version}" for _verb in ("licensed", "released", "available")]
              if _short == "BY" else [f"CC {_short} {_version}"])]
for _name, _title in [("MIT", "MIT"), ("BSD", "BSD"), ("ISC", "ISC")]:
    NOTICES[_name] += [f"{_verb} under the {_title} License" for _verb in
                       ("licensed", "released", "distributed", "available", "published")]
    NOTICES[_name].append(f"the terms of the {_title} License")


# What names a licence in a declaration: SPDX identifiers, and GNU licences as GPLv3 or GPL-3.
IDENTIFIERS = {
    **{name: [name] for name in ("0BSD", "Apache-2.0", "Artistic-2.0", "BSL-1.0", "CC0-1.0", "EPL-2.0", "EUPL-1.2", "ISC",
                                 "MIT", "MPL-2.0", "OFL-1.1", "Unlicense", "WTFPL", "Zlib")},
    "BSD": ["BSD", "BSD-2-Clause", "BSD-3-Clause"],
    "GFDL": [f"GFDL-{version}{end}" for version in ("1.1", "1.2", "1.3") for end in ("", "-only", "-or-later")],
    **{name: [name] for name in NOTICES if name.startswith("CC-")},
}
for _gnu in ("GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0"):
    _family, _version = _gnu.split("-")
    _short = _version.removesuffix(".0")
    IDENTIFIERS[_gnu] = [_gnu, f"{_gnu}-only", f"{_gnu}-or-later", f"{_family}v{_short}", f"{_family}-{_short}"]
DECLARED = "spdxdeclaration names the identifier {} alone"
for _name, _own in IDENTIFIERS.items():
    NOTICES[_name] += [DECLARED.format(x) for x in _own]
# A declaration, and the identifiers in it; several are joined by AND, OR or WITH.
_IDENTIFIER = r"\(*[A-Za-z0-9][A-Za-z0-9.+-]*\)*"
DECLARATION = (r"(?i)\b(?:SPDX-License-Identifier:|Licen[sc]e:|(?:licensed|released|distributed|available|published) under"
               rf"(?: the)?)[ \t]*({_IDENTIFIER}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{_IDENTIFIER})*)")


# Words of notices that are in many other texts too.
COMMON = set("a and any available by copy distributed for free from in is it of or permission permitted provided public "
             "published purpose released rights software terms the this to under union universal version want what "
             "use with without work you".split())


def _with_shingles(df: DataFrame, text: str, column: str) -> DataFrame:
    """Add the hashes of every run of five words of ``text``; fewer words are one run, null has none."""
    # The words are a column of their own, so a text is split once and not for every run.
    words = F.filter(F.split(F.lower(F.col(text)), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    last = F.greatest(F.size("_words") - SHINGLE_WORDS + 1, F.lit(1))
    runs = F.transform(F.sequence(F.lit(1), last),
                       lambda i: F.xxhash64(F.array_join(F.slice("_words", i, SHINGLE_WORDS), " ")))
    none = F.array().cast("array<bigint>")
    return df.withColumn("_words", words).withColumn(
        column, F.when(F.size("_words") > 0, runs).otherwise(none)).drop("_words")


def write_out_declarations(text: Column) -> Column:
    """The text with a sentence at its end for every licence identifier that it declares."""
    declared = F.regexp_extract_all(text, F.lit(DECLARATION), F.lit(1))
    names = F.flatten(F.transform(declared, lambda d: F.split(d, r"(?i)[ \t]+(?:AND|OR|WITH)[ \t]+")))
    before, after = DECLARED.split("{}")
    sentences = F.transform(F.array_distinct(names), lambda x: F.concat(
        F.lit(before), F.regexp_replace(x, r"^\(+|[.+)]+$", ""), F.lit(after)))
    return F.when(text.rlike("(?i)licen[sc]e|(?:released|distributed|available|published) under"),
                  F.concat_ws("\n", text, F.array_join(sentences, "\n"))).otherwise(text)


def _bands(shingles: Column) -> Column:
    """The distinct smallest shingles of all windows under all permutations.

    Exclusive-or with a fixed random number permutes the hashes, and undoing
    it gives back the shingle, so one number stands for a band's value.
    """
    def smallest(window: Column, mask: Column) -> Column:
        return F.array_min(F.transform(window, lambda x: x.bitwiseXOR(mask))).bitwiseXOR(mask)

    masks = [F.xxhash64(F.lit(f"band {k}")) for k in range(BANDS)]
    starts = F.sequence(F.lit(1), F.greatest(F.size(shingles) - WINDOW + STEP, F.lit(1)), F.lit(STEP))
    windows = F.transform(starts, lambda i: F.slice(shingles, i, WINDOW))
    values = F.transform(windows, lambda w: F.array(*[smallest(w, m) for m in masks]))
    return F.when(F.size(shingles) > 0, F.array_distinct(F.flatten(values)))


def anchor_words(notices: dict[str, list[str]]) -> list[str]:
    """Words of which every text that holds enough of a notice has at least one.

    The chosen words cover more of each notice's shingles than a confirmed
    text may lack. A word also stands for longer ones that it is part of, but
    one of up to three letters only for itself.
    """
    import re

    def covers(word: str, shingle: set[str]) -> bool:
        return word in shingle or len(word) > 3 and any(word in w for w in shingle)

    open_notices = []
    for text in (t for texts in notices.values() for t in texts):
        words = re.findall(r"[^\W_]+", text.lower())
        n = max(len(words) - SHINGLE_WORDS + 1, 1)
        open_notices.append([set(words[i:i + SHINGLE_WORDS]) for i in range(n)])
    chosen: list[str] = []
    while True:
        left = [s for s in open_notices
                if sum(any(covers(c, x) for c in chosen) for x in s) <= (1 - CONTAINED) * len(s) + 1e-9]
        if not left:
            return chosen
        own = {w for s in left for x in s for w in x}.difference(chosen)
        words = sorted({w for w in own if not w.isdigit() and w not in COMMON} or own)
        chosen.append(max(words, key=lambda w: sum(sum(covers(w, x) for x in s) / len(s) for s in left)))


def _has_word(text: Column, word: str) -> Column:
    if len(word) > 3:
        return F.contains(text, F.lit(word))
    return F.contains(text, F.lit(word)) & text.rlike(rf"(?<![\p{{L}}\p{{N}}]){word}(?![\p{{L}}\p{{N}}])")


def find_notices(docs: DataFrame, notices: dict[str, list[str]] | None = None,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: doc_id, licenses, containment.

    ``licenses`` lists the licences whose notices the text holds, in order,
    and ``containment`` the largest share of each one's shingles found there.
    Null and empty texts, and texts without a notice, have empty lists.
    """
    notices = notices or NOTICES
    spark = docs.sparkSession
    texts = texts_of(docs, id_column, text_column).withColumn("text", write_out_declarations(F.col("text")))
    rows = [(name, text) for name, own in notices.items() for text in own]
    templates = spark.createDataFrame(rows, "license string, notice string")
    templates = _with_shingles(templates, "notice", "template")
    # The notices are a parameter; their few windows and shingles fit in the plan.
    known = [(r["license"], sorted(set(r["template"])), r["band"]) for r in
             templates.withColumn("band", _bands(F.col("template"))).collect()]
    bands = F.array(*[F.lit(x) for x in sorted({b for _, _, own in known for b in own})])
    possible = F.greatest(F.lit(False), *[_has_word(F.lower("text"), w) for w in anchor_words(notices)])
    # Texts without an anchor word cannot hold enough of any notice; their shingles need not be made.
    sketched = _with_shingles(texts.withColumn("text", F.when(possible, F.col("text"))),
                              "text", "shingles").drop("text")
    retrieved = F.array_intersect(F.coalesce(_bands(F.col("shingles")), F.array().cast("array<bigint>")), bands)
    found = sketched.withColumn("retrieved", retrieved)
    by_license: dict[str, list[Column]] = {}
    for name, template, own in known:
        by_license.setdefault(name, []).append(F.struct(
            F.array(*[F.lit(x) for x in template]).alias("template"), F.array(*[F.lit(x) for x in own]).alias("bands")))
    licenses = F.array(*[F.struct(F.lit(name).alias("license"), F.array(*own).alias("notices"))
                         for name, own in sorted(by_license.items())])

    def share(notice: Column) -> Column:
        both = F.size(F.array_intersect(F.col("shingles"), notice["template"]))
        return F.when(F.arrays_overlap(F.col("retrieved"), notice["bands"]),
                      both / F.size(notice["template"])).otherwise(0.0)

    held = F.filter(F.transform(licenses, lambda x: F.struct(
        x["license"].alias("license"), F.array_max(F.transform(x["notices"], share)).alias("share"))),
        lambda x: x["share"] >= CONTAINED)
    return found.withColumn("held", F.when(F.size("retrieved") > 0, held)).select(
        "doc_id", F.coalesce("held.license", F.array().cast("array<string>")).alias("licenses"),
        F.coalesce("held.share", F.array().cast("array<double>")).alias("containment"))
