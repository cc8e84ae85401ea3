"""Licence recognition by sentence rules.

Sentences are normalised and mapped to the identifiers of known licence
sentences. A licence is recognised where the sequence of identifiers holds that
of one of its rules, so a full text counts only with its sentences in order.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrascreen.llm.tables import table

#: Known licence sentences by identifier.
SENTENCES = {
    "mit-name": "Released under the MIT License.",
    "mit-licensed": "Licensed under the MIT License.",
    "mit-this": "This project is licensed under the MIT License.",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights "
    "to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to "
    "whom the Software is furnished to do so, subject to the following conditions:",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "mit-warranty": "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO "
    "THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
    "provided that the above copyright notice and this permission notice appear in all copies.",
    "apache-name": "Licensed under the Apache License, Version 2.0.",
    "apache-grant": "Licensed under the Apache License, Version 2.0 (the \"License\");",
    "apache-comply": "you may not use this file except in compliance with the License.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
    "in the documentation and/or other materials provided with the distribution.",
    "bsd-endorse": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
    "derived from this software without specific prior written permission.",
    "bsd-warranty": "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, "
    "INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED.",
    "gpl3-name": "This work is licensed under the GNU General Public License, version 3.",
    "gpl-free": "you can redistribute it and/or modify it under the terms of the GNU General Public License as "
    "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "gpl-warranty": "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;",
    "mpl-terms": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "cc-by": "Licensed under CC BY 4.0.",
    "cc-by-sa": "Licensed under CC BY-SA 4.0.",
    "cc-by-nc": "Licensed under CC BY-NC 4.0.",
    "cc-by-long": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "cc0": "Licensed under CC0 1.0.",
    "reserved": "All rights reserved.",
}

#: Licences with the sentence sequences that state them.
RULES = {
    "MIT": [["mit-name"], ["mit-licensed"], ["mit-this"], ["mit-grant", "mit-notice", "mit-warranty"]],
    "ISC": [["isc-grant"]],
    "Apache-2.0": [["apache-name"], ["apache-grant", "apache-comply"]],
    "BSD-2-Clause": [["bsd-grant", "bsd-source", "bsd-binary", "bsd-warranty"]],
    "BSD-3-Clause": [["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse", "bsd-warranty"]],
    "GPL-3.0": [["gpl3-name"], ["gpl-free", "gpl-warranty"]],
    "MPL-2.0": [["mpl-terms"]],
    "CC-BY-4.0": [["cc-by"], ["cc-by-long"]],
    "CC-BY-SA-4.0": [["cc-by-sa"]],
    "CC-BY-NC-4.0": [["cc-by-nc"]],
    "CC0-1.0": [["cc0"]],
    "all-rights-reserved": [["reserved"]],
}

#: Every known sentence has one of these; others needn't be normalised.
CUE = r"(?i)licen[sc]|warrant|permi|redistribut|notice|reserved|endorse"
#: Sentences end at these marks before white space, or at an empty line. The "v." of a version ends none.
SENTENCE_END = r"(?<=[.!?;:])(?!(?<=\bv\.)\W+\d)\s+|\n\s*\n"


def _plain(text: str) -> str:
    return re.sub(r"[^a-z0-9]+", " ", text.lower()).strip()


def _known(parts: Column) -> Column:
    """The identifiers of known licence sentences among ``parts``, in order."""
    names = F.create_map(*[F.lit(x) for name, text in SENTENCES.items() for x in (_plain(text), name)])
    plain = F.transform(F.filter(parts, lambda s: s.rlike(CUE)), lambda s: F.trim(F.regexp_replace(F.lower(s), r"[^a-z0-9]+", " ")))
    # Headings and list marks before a clause don't belong to its sentence.
    plain = F.transform(plain, lambda s: F.regexp_replace(s, r"^(?:\d+|[a-z]) (?=redistribut|neither)", ""))
    return F.filter(F.transform(plain, lambda s: F.element_at(names, s)), lambda name: name.isNotNull())


def recognised_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The licences that each document states: ``doc_id, licenses, sentences``.

    Sentences are looked for across lines and, where a line has no full stop
    before it, line by line. ``licenses`` is sorted and has each once;
    ``sentences`` has the identifiers of the known sentences. Both are empty for
    null, empty and other texts without any. Repeated rows are each returned;
    other columns are ignored.
    """
    text = F.coalesce(text_col, F.lit(""))
    found = docs.select(F.col(id_col).alias("doc_id"), _known(F.split(text, SENTENCE_END)).alias("sentences"),
                        _known(F.split(text, r"\n")).alias("lines"))
    joined = F.concat(F.lit(" "), F.array_join("sentences", " "), F.lit("  "), F.array_join("lines", " "), F.lit(" "))
    stated = [F.when(_any(joined, rules), F.lit(name)) for name, rules in RULES.items()]
    return found.select("doc_id", F.array_sort(F.array_compact(F.array(*stated))).alias("licenses"),
                        F.array_union("sentences", "lines").alias("sentences"))


def _any(ids: Column, rules: list[list[str]]) -> Column:
    out = F.lit(False)
    for rule in rules:
        out = out | ids.contains(f" {' '.join(rule)} ")
    return out


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences stated in all ``documents``."""
    return recognised_licenses(table(spark, folder, "documents"))
