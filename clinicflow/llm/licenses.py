"""License scans: canonical digests of whole texts, looked up among the digests of known licence texts.

Canonical form: lower case, without copyright lines, British and other equivalent spellings made one, and every run
of punctuation and white space as one space. Each document is looked up as a whole; so is each of its lines, which
finds one-line notices. The known texts are a table of any size (license_id, text); `known_licenses` gives one
of common licences to start with.

Everything is built from SQL functions, so texts never leave the JVM. Null and empty texts, and texts without a
letter or digit, match nothing. A text that stands for several licences gets the smallest id.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.llm.batches import staged

# Spellings that mean the same, after lower-casing; the second one is canonical.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authorisation": "authorization",
    "authorised": "authorized",
    "calibre": "caliber",
    "cancelled": "canceled",
    "capitalisations": "capitalizations",
    "catalogue": "catalog",
    "categorise": "categorize",
    "centre": "center",
    "emphasised": "emphasized",
    "favour": "favor",
    "favourite": "favorite",
    "fulfil ": "fulfill ",
    "fulfilment": "fulfillment",
    "initialise": "initialize",
    "judgement": "judgment",
    "labelling": "labeling",
    "labour": "labor",
    "licence": "license",
    "maximise": "maximize",
    "modelled": "modeled",
    "modelling": "modeling",
    "offence": "offense",
    "optimise": "optimize",
    "organisation": "organization",
    "organise": "organize",
    "practise": "practice",
    "programme": "program",
    "realise": "realize",
    "recognise": "recognize",
    "signalling": "signaling",
    "sub license": "sublicense",
    "utilisation": "utilization",
    "whilst": "while",
    "wilful ": "willful ",
}

# Notices that name a licence in one line.
KNOWN_NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("BSD-3-Clause", "SPDX-License-Identifier: BSD-3-Clause"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("GPL-3.0-only", "SPDX-License-Identifier: GPL-3.0-only"),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
]

_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL
THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT,
TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE."""
_ISC_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY
SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE
USE OR PERFORMANCE OF THIS SOFTWARE."""

_REDISTRIBUTION = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.

"""
_BSD_WARRANTY = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY
OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

# Whole licence texts without their titles. Longer ones are files in license_texts.
KNOWN_TEXTS = [
    (
        "MIT",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

"""
        + _WARRANTY,
    ),
    (
        "ISC",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.

"""
        + _ISC_WARRANTY,
    ),
    (
        "0BSD",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted.

"""
        + _ISC_WARRANTY,
    ),
    ("BSD-2-Clause", _REDISTRIBUTION + _BSD_WARRANTY),
    (
        "BSD-3-Clause",
        _REDISTRIBUTION
        + """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission.

"""
        + _BSD_WARRANTY,
    ),
    (
        "Zlib",
        """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held
liable for any damages arising from the use of this software.

Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter
it and redistribute it freely, subject to the following restrictions:

1. The origin of this software must not be misrepresented; you must not claim that you wrote the original software. If
you use this software in a product, an acknowledgment in the product documentation would be appreciated but is not
required.
2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original
software.
3. This notice may not be removed or altered from any source distribution.
""",
    ),
    (
        "BSL-1.0",
        """Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and
accompanying documentation covered by this license (the "Software") to use, reproduce, display, distribute, execute,
and transmit the Software, and to prepare derivative works of the Software, and to permit third-parties to whom the
Software is furnished to do so, all subject to the following:

The copyright notices in the Software and this entire statement, including the above license grant, this restriction
and the following disclaimer, must be included in all copies of the Software, in whole or in part, and all derivative
works of the Software, unless such copies or derivative works are solely in the form of machine-executable object code
generated by a source language processor.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE, TITLE AND NON-INFRINGEMENT. IN NO EVENT SHALL THE
COPYRIGHT HOLDERS OR ANYONE DISTRIBUTING THE SOFTWARE BE LIABLE FOR ANY DAMAGES OR OTHER LIABILITY, WHETHER IN
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN
THE SOFTWARE.
""",
    ),
    (
        "Unlicense",
        """This is free and unencumbered software released into the public domain.

Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or
as a compiled binary, for any purpose, commercial or non-commercial, and by any means.

In jurisdictions that recognize copyright laws, the author or authors of this software dedicate any and all copyright
interest in the software to the public domain. We make this dedication for the benefit of the public at large and to
the detriment of our heirs and successors. We intend this dedication to be an overt act of relinquishment in perpetuity
of all present and future rights to this software under copyright law.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS BE
LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.

For more information, please refer to <http://unlicense.org>
""",
    ),
]
# Titles that these texts usually have.
TITLES = {
    "MIT": ["MIT License", "The MIT License", "The MIT License (MIT)"],
    "ISC": ["ISC License", "The ISC License", "ISC License (ISC)"],
    "0BSD": ["BSD Zero Clause License", "Zero-Clause BSD", "BSD 0-Clause License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "The 2-Clause BSD License", 'BSD 2-Clause "Simplified" License'],
    "BSD-3-Clause": ["BSD 3-Clause License", "The 3-Clause BSD License", 'BSD 3-Clause "New" or "Revised" License'],
    "Zlib": ["zlib License", "The zlib License", "The zlib/libpng License"],
    "BSL-1.0": ["Boost Software License - Version 1.0 - August 17th, 2003"],
    "Unlicense": ["The Unlicense"],
}
# What follows the word copyright where a line of a licence's own sentences begins with it.
_SENTENCES = (
    "and|are|disclaimers?|doctrines?|holders?|if|interests?|laws?|licenses?|notices?|of|on|or|owners?|ownership|"
    "permissions?|resulting|statements?|the (?:library|program|software)|treaty"
)
# The files in license_texts, and how many lines with text their titles take.
TITLE_LINES = {
    "Apache-2.0": 3,
    "Artistic-1.0-Perl": 1,
    "CC0-1.0": 2,
    "GFDL-1.2-only": 2,
    "GFDL-1.3-only": 2,
    "GPL-1.0-only": 2,
    "GPL-2.0-only": 2,
    "GPL-3.0-only": 2,
    "LGPL-2.0-only": 2,
    "LGPL-2.1-only": 2,
    "LGPL-3.0-only": 2,
    "MPL-1.1": 2,
    "MPL-2.0": 2,
}
_TERMS_END = "END OF TERMS AND CONDITIONS"


def canonical(text: Column) -> Column:
    """The canonical form; lines stay apart."""
    owned = rf"(?:copyright|\(c\)|©)[ \t]*(?:\(c\)|©|[0-9]{{4}})|copyright[ \t]+(?!(?:{_SENTENCES})\b)[^ \t\n]"
    plain = F.regexp_replace(F.lower(text), rf"(?m)^[ \t/#*;-]*(?:{owned})[^\n]*$|\bhttps(?=:)", "")
    plain = F.concat(F.lit(" "), F.regexp_replace(plain, r"[^\p{L}\p{N}\n]+", " "), F.lit(" "))
    return reduce(lambda t, pair: F.replace(t, *map(F.lit, pair)), EQUIVALENT_SPELLINGS.items(), plain)


def _digest(plain: Column) -> Column:
    """A digest of canonical text on one line; null if nothing is left."""
    line = F.trim(F.regexp_replace(plain, r"[ \n]+", " "))
    return F.when(line != "", F.sha2(line, 256))


def _forms() -> Iterator[tuple[str, str]]:
    """(license_id, text) for the forms in which whole licences are found: with and without a title, a line that
    reserves all rights, and instructions after the terms."""
    for name, text in KNOWN_TEXTS:
        bodies = {text, re.sub(r"(?m)^[0-9]\. ", "", text), text.replace("http:", "https:")}
        for title in ["", *TITLES[name]]:
            for reserved in ("", "All rights reserved."):
                yield from ((name, f"{title}\n{reserved}\n{body}") for body in bodies)
    folder = resources.files("clinicflow.llm") / "license_texts"
    for name, lines in TITLE_LINES.items():
        text = (folder / f"{name}.txt").read_text(encoding="utf-8")
        untitled = re.sub(rf"\A(?:\s*\S[^\n]*\n){{{lines}}}", "", text)
        for form in (text, untitled):
            terms, end, rest = form.partition(_TERMS_END)
            # Where the instructions are filled in, their copyright line counts as one.
            filled = re.sub(r"(?m)^ *Copyright \[yyyy\].*$", "", rest)
            for whole in (form, terms + end, terms + end + filled):
                yield from ((name, x) for x in (whole, whole.replace("http:", "https:")))


def known_licenses(spark: SparkSession) -> DataFrame:
    """The texts that come with the library, as a table."""
    return spark.createDataFrame(KNOWN_NOTICES + sorted(set(_forms())), "license_id: string, text: string")


def find_licenses(
    documents: DataFrame, known: DataFrame, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Per row of `documents`: key, digest, license_id (of the whole text, or null), notices (ids, sorted)."""
    digests = (
        known.select(_digest(canonical(F.col("text"))).alias("known_digest"), F.col("license_id").alias("found"))
        .filter("known_digest is not null")
        .groupBy("known_digest")
        .agg(F.min("found").alias("found"))
    )
    plain = documents.select(F.col(key).alias("key"), canonical(F.col(text)).alias("plain"))
    lines = F.array_distinct(F.array_compact(F.transform(F.split("plain", "\n"), lambda x: F.unhex(_digest(x)))))
    coded = staged(plain.select("key", _digest(F.col("plain")).alias("digest"), lines.alias("lines")), "licenses")
    notices = (
        coded.select("key", "digest", F.explode("lines").alias("line"))
        .join(digests, F.col("line") == F.unhex("known_digest"))
        .groupBy(F.col("key").alias("n_key"), F.col("digest").alias("n_digest"))
        .agg(F.sort_array(F.collect_set("found")).alias("notices"))
    )
    same = F.col("key").eqNullSafe(F.col("n_key")) & F.col("digest").eqNullSafe(F.col("n_digest"))
    return (
        coded.join(digests, F.col("digest") == F.col("known_digest"), "left")
        .join(notices, same, "left")
        .select(
            F.col("key").alias(key),
            "digest",
            F.col("found").alias("license_id"),
            F.coalesce("notices", F.array().cast("array<string>")).alias("notices"),
        )
    )
