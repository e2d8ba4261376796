"""License scan: sentences are recognised one by one, then rules match their sequence.

A text is brought to a plain form and searched for known licence sentences,
which begin and end with a line or sentence and may be wrapped in between.  What remains of a document is a short sequence of sentence
identifiers, in text order.  Rules, each a licence with the sequence that states
it, are tried from the most to the least specific; a rule takes its sentences
out, so the notice of a long licence isn't counted again as a shorter one.
All steps are column expressions on one row; nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.llm.text import read_table

#: SPDX identifiers of common licences; those of GNU licences and Creative Commons follow.
COMMON = """0BSD AFL-2.1 AFL-3.0 Apache-1.0 Apache-1.1 Apache-2.0 APSL-2.0 Artistic-1.0 Artistic-1.0-Perl Artistic-2.0 Beerware BlueOak-1.0.0 BSD-1-Clause BSD-2-Clause
BSD-2-Clause-Patent BSD-3-Clause BSD-3-Clause-Clear BSD-3-Clause-LBNL BSD-4-Clause BSL-1.0 BUSL-1.1 bzip2-1.0.6 CC0-1.0 CDDL-1.0 CDDL-1.1 CECILL-2.0 CECILL-2.1
CECILL-B CECILL-C CPL-1.0 curl ECL-2.0 EFL-2.0 Elastic-2.0 EPL-1.0 EPL-2.0 EUPL-1.1 EUPL-1.2 FSFAP FTL HPND ICU IJG ISC JSON Libpng libtiff LPPL-1.3c MIT MIT-0 MPL-1.0
MPL-1.1 MPL-2.0 MPL-2.0-no-copyleft-exception MS-PL MS-RL MulanPSL-2.0 NCSA ODbL-1.0 ODC-By-1.0 OFL-1.0 OFL-1.1 OpenSSL OSL-3.0 PDDL-1.0 PHP-3.0 PHP-3.01 PostgreSQL
PSF-2.0 Python-2.0 QPL-1.0 Ruby Sleepycat SSPL-1.0 Unicode-3.0 Unicode-DFS-2016 Unlicense UPL-1.0 Vim W3C WTFPL X11 Zlib ZPL-2.0 ZPL-2.1""".split()
GNU = [f"GPL-{v}" for v in ("1.0", "2.0", "3.0")] + [f"LGPL-{v}" for v in ("2.0", "2.1", "3.0")] + ["AGPL-1.0", "AGPL-3.0", "GFDL-1.1", "GFDL-1.2", "GFDL-1.3"]
CREATIVE = [f"CC-{kind}-{v}" for kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND") for v in ("1.0", "2.0", "2.5", "3.0", "4.0")]
#: Identifiers in plain form; a GNU licence of one version alone may lack "only", and a version its last zero.
IDS = {spdx.lower().replace("-", " ").replace(".", " "): spdx for spdx in COMMON + CREATIVE}
IDS |= {f"{base}{end}": f"{spdx}-{'or-later' if end == ' or later' else 'only'}" for spdx in GNU for end in ("", " only", " or later")
        for plain_id in [spdx.lower().replace("-", " ").replace(".", " ")] for base in {plain_id, plain_id.removesuffix(" 0")}}
#: Other names by which a notice calls a licence, in plain form.
NAMES = {
    "mit license": "MIT", "mit": "MIT", "expat license": "MIT", "x11 license": "X11", "isc license": "ISC", "zlib license": "Zlib", "unlicense": "Unlicense",
    **{f"apache {kind}license {v}2 0": "Apache-2.0" for kind in ("", "software ") for v in ("version ", "v", "v ", "")}, "apache 2 0 license": "Apache-2.0",
    **{f"mozilla public license {v}{n}": f"MPL-{n.replace(' ', '.')}" for v in ("version ", "v", "v ", "") for n in ("1 1", "2 0")},
    **{f"eclipse public license {v}{n}": f"EPL-{n.replace(' ', '.')}" for v in ("version ", "v", "v ", "") for n in ("1 0", "2 0")},
    "bsd 2 clause license": "BSD-2-Clause", "simplified bsd license": "BSD-2-Clause", "bsd 3 clause license": "BSD-3-Clause", "new bsd license": "BSD-3-Clause",
    "modified bsd license": "BSD-3-Clause", "boost software license version 1 0": "BSL-1.0", "sil open font license version 1 1": "OFL-1.1",
    "artistic license 2 0": "Artistic-2.0", "creative commons zero v1 0 universal": "CC0-1.0", "cc0 1 0 universal": "CC0-1.0",
}
#: Wordings of GNU and Creative Commons licences that come to their plain identifiers.
SHORTER = [
    (r"gnu (?:lesser|library) general public license|gnu lgpl", "lgpl"), (r"gnu affero general public license|gnu agpl", "agpl"),
    (r"gnu general public license|gnu gpl", "gpl"), (r"gnu free documentation license|gnu fdl", "gfdl"),
    (r" as published by the free software foundation(?: inc)?| of the license| either(?= v)| at your option", ""),
    (r"\b([al]?gpl|gfdl) ?(?:version|v)? ?(\d)", "$1 $2"), (r" or (?:any )?later(?: version)?", " or later"),
    (r"creative commons attribution", "cc by"), (r" non ?commercial", " nc"), (r" share ?alike", " sa"), (r" no ?deriv(?:ative)?s(?: works)?", " nd"),
]
#: Sentences of licence texts, in plain form, and their identifiers.
SENTENCES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software "
    "to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense "
    "and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions": "mit-grant",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software": "mit-notice",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above "
    "copyright notice and this permission notice appear in all copies": "isc-grant",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd-grant",
    "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer": "bsd-source",
    "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the "
    "documentation and or other materials provided with the distribution": "bsd-binary",
    "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this "
    "software without specific prior written permission": "bsd-names",
    "all advertising materials mentioning features or use of this software must display the following acknowledgement": "bsd-advertising",
    "you may not use this file except in compliance with the license": "apache-use",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the "
    "free software foundation either version 3 of the license or at your option any later version": "gpl3-grant",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the "
    "free software foundation either version 2 of the license or at your option any later version": "gpl2-grant",
    "this is free and unencumbered software released into the public domain": "unlicense-grant",
    "apache license version 2 0 january 2004": "apache2-title",
    "gnu general public license version 3 29 june 2007": "gpl3-title",
    "gnu general public license version 2 june 1991": "gpl2-title",
    "gnu lesser general public license version 3 29 june 2007": "lgpl3-title",
    "gnu lesser general public license version 2 1 february 1999": "lgpl2-title",
    "gnu affero general public license version 3 19 november 2007": "agpl3-title",
    "mozilla public license version 2 0": "mpl2-title",
}
#: Wordings of a sentence above that name an organisation, in plain form, as a pattern.
VARIANTS = {
    r"(?:neither the names? of (?:[^ \n]+ ){1,20}?nor the names? of (?:[^ \n]+ ){1,6}?may|the names? of (?:[^ \n]+ ){1,20}?may not) be used to endorse or "
    r"promote products derived from this software without (?:specific )?prior written permission": "neither the name of the copyright holder nor the names "
    "of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
}
#: Sequences of sentence identifiers that state a licence, the most specific first.
RULES = [
    ("BSD-4-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-names")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("MIT", ("mit-grant", "mit-notice")),
    ("Apache-2.0", ("under-Apache-2.0", "apache-use")),
    ("MIT", ("mit-grant",)),
    ("ISC", ("isc-grant",)),
    ("GPL-3.0-or-later", ("gpl3-grant",)),
    ("GPL-2.0-or-later", ("gpl2-grant",)),
    ("Unlicense", ("unlicense-grant",)),
    *((spdx, (title,)) for title, spdx in (("apache2-title", "Apache-2.0"), ("gpl3-title", "GPL-3.0-only"), ("gpl2-title", "GPL-2.0-only"),
                                           ("lgpl3-title", "LGPL-3.0-only"), ("lgpl2-title", "LGPL-2.1-only"), ("agpl3-title", "AGPL-3.0-only"),
                                           ("mpl2-title", "MPL-2.0"))),
    *((spdx, (f"under-{spdx}",)) for spdx in sorted({*IDS.values(), *NAMES.values()})),
]
#: The many openings of a notice.
OPENING = (r"(?:(?:(?:this |the )?(?:(?:work|file|program|software|document|project|code|library|text|content) )?(?:is |are )?(?:dual )?"
           r"(?:licensed|released|distributed|published|available|made available|provided) |"
           r"(?:this )?[^ \n]+ is free software you can redistribute it and or modify it |this program and the accompanying materials are made available |"
           r"this source code form is subject to (?=the terms))?under |this source code form is subject to )(?:either of )?(?:the )?(?:terms of (?:either )?(?:the )?)?(?:a )?")


def any_of(names) -> str:
    """Any of the names, the longest first."""
    return f"(?:{'|'.join(sorted(names, key=len, reverse=True))})"


FOUNDATION = "(?: as published by the free software foundation(?: inc)?)?"
GNU_NAME = (r"(?:gnu (?:(?:lesser |library |affero )?general public license|free documentation license|[al]?gpl|fdl)|[al]?gpl|gfdl)" + FOUNDATION +
            r"(?: either)? ?(?:version|v)? ?\d(?: \d)?(?: of the license)?" + FOUNDATION + "(?: only| or(?: at your option)?(?: any)? later(?: version)?)?")
CREATIVE_NAME = (r"(?:creative commons attribution|cc by)(?: non ?commercial| nc)?(?: share ?alike| sa| no ?deriv(?:ative)?s(?: works)?| nd)? \d \d"
                 "(?: international| unported| generic)?(?: public)?")
#: Identifiers without a version are common words, so only a tag may use them alone.
NAMED = f"(?:{GNU_NAME}|{CREATIVE_NAME}|{any_of([*NAMES, *(i for i in IDS if i[-1].isdigit())])})(?: license)?"
#: A notice may name several licences, "the License" it defines, and where to read it.
NOTICE = f"{OPENING}{NAMED}(?:(?: and or| and| or)(?: the)? {NAMED})*(?: the license| which (?:is available|accompanies)[^\\n]*)?"
#: A tag holds an expression of identifiers, maybe with exceptions.
TAG = f"spdx license identifier {any_of(IDS)}(?:(?: and| or)? {any_of(IDS)}| with [^\\n]*)*"
#: A line of a file's header or of a package's description.
LABEL = f"licen[sc]e {any_of({*IDS, *NAMES})}"
#: All known sentences in a plain text, whose lines end where a line or sentence did.
KNOWN = f"(?dm)^(?:{'|'.join([TAG, LABEL, *VARIANTS, NOTICE, *sorted(SENTENCES, key=len, reverse=True)])})(?= ?$)".replace(" ", r"\s")
#: Every known sentence has one of these words, so other texts needn't be searched.
HINT = "(?i)under|license|subject to the terms|permission|redistribution|software"


def plain(text: Column) -> Column:
    """The text in lower-case words of letters and digits, a line for each line or sentence."""
    text = F.regexp_replace(F.regexp_replace(F.lower(text), r"(?<=gpl.{1,6}[0-9])\+", " or later"), r"\r|(?<=[.!?;])\s+", "\n")
    return F.ltrim(F.regexp_replace(F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", " "), r" ?\n[ \n]*", "\n"))


def with_licenses(docs: DataFrame) -> DataFrame:
    """``docs`` with ``license_sentences`` and ``licenses``, in place of any such columns.

    The first has the identifiers of the licence sentences in ``text``, in order
    and with repeats; the second the SPDX identifiers of the licences whose rules
    match, sorted and each once.  The whole text is read.  Null and empty texts
    have neither.
    """
    texts, names = (F.create_map(*[F.lit(x) for pair in known.items() for x in pair]) for known in (SENTENCES, IDS | NAMES))

    def identifiers(sentence: Column) -> Column:
        for wording, known in VARIANTS.items():
            sentence = F.regexp_replace(sentence, f"^(?:{wording})$", known)
        short = sentence
        for wording, shorter in SHORTER:
            short = F.regexp_replace(short, wording, shorter)
        named = F.regexp_extract_all(short, F.lit(rf"\b{any_of(IDS | NAMES)}\b(?! exception)"), F.lit(0))
        return F.when(F.map_contains_key(texts, sentence), F.array(F.try_element_at(texts, sentence))).otherwise(
            F.transform(named, lambda name: F.concat(F.lit("under-"), F.try_element_at(names, name))))

    found = F.regexp_extract_all(plain(F.col("text")), F.lit(KNOWN), F.lit(0))
    sentences = F.flatten(F.transform(found, lambda s: identifiers(F.regexp_replace(s, r"\s", " "))))
    docs = docs.withColumn("license_sentences", F.when(F.col("text").rlike(HINT), sentences).otherwise(F.array().cast("array<string>")))
    state = F.struct(F.concat(F.lit("|"), F.array_join("license_sentences", "||"), F.lit("|")).alias("left"),
                     F.array().cast("array<string>").alias("found"))
    rules = F.array(*[F.struct(F.lit(name).alias("name"), F.lit("".join(f"|{x}|" for x in ids)).alias("ids")) for name, ids in RULES])

    def step(s: Column, rule: Column) -> Column:
        has = F.contains(s.left, rule.ids)
        return F.struct(F.when(has, F.replace(s.left, rule.ids, F.lit("#"))).otherwise(s.left).alias("left"),
                        F.when(has, F.concat(s.found, F.array(rule["name"]))).otherwise(s.found).alias("found"))

    matched = F.when(F.size("license_sentences") > 0, F.array_sort(F.array_distinct(F.aggregate(rules, state, step, lambda s: s.found))))
    return docs.withColumn("licenses", F.coalesce(matched, F.array().cast("array<string>")))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every document states, with the sentences that say so."""
    return with_licenses(read_table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", "licenses", "license_sentences")
