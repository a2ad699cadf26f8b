"""Find licence texts and notices by the digest of their canonical form.

Case, punctuation, white space, copyright lines, titles and equivalent spellings do not count. The
canonical form of a whole text, of each of its paragraphs and of each of its lines is hashed and
joined with the digests of known licences and their paragraphs. All of it runs as built-in functions.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Spellings that count as equal, each with the form they take.
SPELLINGS = {
    "licence": "license", "licences": "licenses", "licenced": "licensed", "sublicence": "sublicense", "acknowledgement": "acknowledgment",
    "organisation": "organization", "favour": "favor", "fulfil": "fulfill", "noninfringement": "non infringement",
    "ver": "version", "v": "version",
}

#: Notices by which a text names its licence.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.", "Licensed under the Apache License, Version 2.0 (the \"License\")."],
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License."],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.", "Licensed under the GNU General Public License, version 3."],
    "LGPL-3.0": ["Licensed under the GNU Lesser General Public License, version 3.", "This work is licensed under the GNU Lesser General Public License, version 3."],
    "MPL-2.0": ["Licensed under the Mozilla Public License, version 2.0.", "Licensed under the Mozilla Public License 2.0."],
    "BSD": ["Licensed under the BSD License.", "Released under the BSD License.",
            "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "This work is licensed under CC BY-NC 4.0."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under CC BY 4.0."],
}

MIT_TEXT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the
"Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to
the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR
ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH
THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

ISC_TEXT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the
above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY
DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION,
ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.
"""


BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the
documentation and/or other materials provided with the distribution.
"""

BSD_NAMES = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this
software without specific prior written permission.
"""

BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT
LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT
HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT
LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

#: Full texts in the folder ``licence_texts``.
TEXT_FILES = {"Apache-2.0": "Apache-2.0", "GPL-2.0": "GPL-2", "GPL-3.0": "GPL-3", "LGPL-2.1": "LGPL-2.1", "LGPL-3.0": "LGPL-3", "MPL-2.0": "MPL-2.0", "BSD": "BSD"}
#: Many copies of a licence end here, without the advice on how to apply it.
LAST_LINE = "END OF TERMS AND CONDITIONS"
#: Shorter paragraphs, such as headings, are no sign of a licence.
PARAGRAPH_CHARS = 60
#: A canonical line that is only a licence's title, version or address.
TITLE = (r"^(?:(?:the )?(?:(?:mit|expat|isc|bsd|apache|mozilla|gnu|lesser|general|public|new|modified|simplified|revised|[0-9] clause) )+license"
         r"(?: (?:mit|isc|(?:version )?[0-9]+(?: [0-9]+)?))?|version [0-9]+(?: [0-9]+)? (?:january|february|june) [0-9]{4}|version [0-9]+ [0-9]+ [0-9]+ (?:january|february|june) [0-9]{4}"
         r"|https? (?:www )?(?:apache|opensource|mozilla|gnu) org licenses?(?: [a-z0-9 ]+)?)$")


def known_licences(spark: SparkSession) -> DataFrame:
    """``license, text`` of the notices and licence texts that come with the library."""
    rows = [(name, text) for name, texts in NOTICES.items() for text in texts]
    rows += [("MIT", MIT_TEXT), ("ISC", ISC_TEXT), ("BSD", BSD_CONDITIONS + BSD_DISCLAIMER), ("BSD", BSD_CONDITIONS + BSD_NAMES + BSD_DISCLAIMER)]
    for name, file in TEXT_FILES.items():
        text = files("vigil.llm").joinpath("licence_texts", f"{file}.txt").read_text(encoding="utf-8")
        rows.append((name, text))
        if LAST_LINE in text:
            terms = text[:text.index(LAST_LINE)]
            rows += [(name, terms), (name, terms + LAST_LINE)]
    return spark.createDataFrame(rows, "license string, text string")


def canonical_lines(text: str | Column) -> Column:
    """The canonical lines of a text: lower-case words joined by single spaces; copyright lines and titles are empty."""
    out = F.lower(text)
    out = F.regexp_replace(out, r"(?m)^[^\p{L}\p{N}\n]*(?:copyright(?: ?\(c\)| ?©)? ?\d|\(c\) ?\d|© ?\d|all rights reserved)[^\n]*$", "")
    out = F.regexp_replace(out, r"[^\p{L}\p{N}\n]+", " ")
    spelled = "|".join(SPELLINGS)
    lines = F.transform(F.split(out, "\n"), lambda line: F.trim(line))

    def respelled(line: Column) -> Column:
        for written, form in SPELLINGS.items():
            line = F.regexp_replace(line, rf"\b{written}\b", form)
        return line
    lines = F.transform(lines, lambda line: F.when(line.rlike(rf"\b(?:{spelled})\b"), respelled(line)).otherwise(line))
    return F.transform(lines, lambda line: F.when((F.length(line) < 80) & line.rlike(TITLE), "").otherwise(line))


def _digest(words: Column) -> Column:
    return F.sha2(words, 256)


def find_licences(docs: DataFrame, known: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, license, whole_text, n_lines`` of the texts that are a known licence, or hold a line or paragraph of one.

    ``whole_text`` says that nothing but the licence is there; ``n_lines`` counts single lines that
    are a whole notice or licence, and is 0 if only paragraphs match. A paragraph counts if no other
    known licence has it. A null or blank text matches nothing, blank licences are ignored, rows with
    equal ids are counted together, and a null id is an id of its own. ``known`` is small reference data.
    """
    def whole(lines: str) -> Column:
        return F.array_join(F.filter(lines, lambda line: line != ""), " ")

    def paragraphs(lines: str) -> Column:
        parts = F.transform(F.split(F.array_join(lines, "\n"), "\n\n+"), lambda part: F.trim(F.translate(part, "\n", " ")))
        return F.filter(parts, lambda part: F.length(part) >= PARAGRAPH_CHARS)

    def units(kind: str, words: Column) -> Column:
        return F.transform(words, lambda w: F.struct(F.lit(kind).alias("kind"), w.alias("words")))

    texts = known.select("license", canonical_lines("text").alias("lines"))
    wholes = texts.select("license", whole("lines").alias("words")).where("words <> ''").distinct()
    parts = texts.select("license", F.explode(paragraphs("lines")).alias("words")).union(wholes).distinct()
    parts = parts.groupBy("words").agg(F.min("license").alias("license"), F.count("*").alias("n")).where("n = 1")
    digests = (wholes.select("license", "words", F.explode(F.array(F.lit("text"), F.lit("line"))).alias("kind"))
               .union(parts.select("license", "words", F.lit("paragraph")))
               .select("license", "kind", _digest(F.col("words")).alias("digest"), F.length("words").alias("size")))
    # Only a text as long as some known one can equal it, so others need no digest.
    sizes: dict[str, list[int]] = {"text": [], "line": [], "paragraph": []}
    for kind, size in digests.select("kind", "size").distinct().collect():
        sizes[kind].append(size)

    def sized(kind: str, words: Column) -> Column:
        return units(kind, F.filter(words, lambda w: F.length(w).isin(sizes[kind])))

    lines = docs.select(F.col(id_col).alias("id"), canonical_lines(text_col).alias("lines"))
    found = lines.select("id", F.explode(F.concat(
        sized("text", F.array(whole("lines"))), sized("line", F.col("lines")), sized("paragraph", paragraphs("lines")))).alias("unit")).select("id", "unit.*")
    found = found.withColumn("digest", _digest(F.col("words"))).join(F.broadcast(digests.select("license", "kind", "digest")), ["kind", "digest"])
    return found.groupBy("id", "license").agg(F.max(F.col("kind") == "text").alias("whole_text"), F.count_if(F.col("kind") == "line").alias("n_lines"))
