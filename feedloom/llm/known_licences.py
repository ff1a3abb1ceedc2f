"""Reference texts of common licences and notices, keyed by SPDX identifier.

Long licences are stored in `licence_files`, one per file. Use `licences.read_licence_files` for other directories.
"""

from collections.abc import Iterator
from importlib import resources

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"
PUBLIC_DOMAIN = "LicenseRef-Public-Domain"

# Licences grouped by their conditions on reuse, from least to most restrictive.
FAMILIES = {
    "public-domain": ("CC0-1.0", "Unlicense", PUBLIC_DOMAIN),
    "permissive": (
        "0BSD",
        "Apache-2.0",
        "BSD-2-Clause",
        "BSD-3-Clause",
        "CC-BY-3.0",
        "CC-BY-4.0",
        "ISC",
        "MIT",
    ),
    "copyleft": (
        "AGPL-3.0",
        "CC-BY-SA-3.0",
        "CC-BY-SA-4.0",
        "GPL-2.0",
        "GPL-3.0",
        "LGPL-2.1",
        "LGPL-3.0",
        "MPL-2.0",
    ),
    "restricted": (
        "CC-BY-NC-3.0",
        "CC-BY-NC-4.0",
        "CC-BY-NC-ND-3.0",
        "CC-BY-NC-ND-4.0",
        "CC-BY-NC-SA-3.0",
        "CC-BY-NC-SA-4.0",
        "CC-BY-ND-3.0",
        "CC-BY-ND-4.0",
    ),
    "reserved": (ALL_RIGHTS_RESERVED,),
}

# Licence notice templates, with {} as the placeholder for the licence name.
NOTICE_TEMPLATES = (
    "SPDX-License-Identifier: {}",
    "License: {}",
    *(
        f"{subject}{verb} under {article}{{}}{noun}."
        for subject in ("", "This work is ", "This project is ")
        for verb in ("licensed", "released", "distributed")
        for article in ("", "a ", "the ", "the terms of the ")
        for noun in ("", " license")
    ),
)
_GNU_NAMES = {"GPL": "General", "LGPL": "Lesser General", "AGPL": "Affero General"}
_CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT,
TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted{condition}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN
AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""
_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution.
{third}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
in compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on
an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License."""

_GNU_HEADER = """This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU
{name} Public License as published by the Free Software Foundation, either version {version} of the License, or (at
your option) any later version."""

_MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""

_TEXTS = (
    ("MIT", _MIT),
    ("MIT", f"The MIT License (MIT)\n{_MIT}"),
    ("ISC", _ISC.format(condition=_ISC_CONDITION)),
    ("0BSD", _ISC.format(condition="")),
    ("BSD-2-Clause", _BSD.format(third="*")),
    ("BSD-3-Clause", _BSD.format(third=_BSD_THIRD_CLAUSE)),
    ("BSD-3-Clause", _BSD_THIRD_CLAUSE),
    ("Apache-2.0", _APACHE_HEADER),
    ("MPL-2.0", _MPL_HEADER),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    (PUBLIC_DOMAIN, "This work is in the public domain."),
    (PUBLIC_DOMAIN, "This work is dedicated to the public domain."),
    (ALL_RIGHTS_RESERVED, "All rights reserved."),
)

_END_OF_TERMS = "END OF TERMS AND CONDITIONS"
_UNLICENSE_LINK = "For more information, please refer to <https://unlicense.org>"


def iter_licence_texts() -> Iterator[tuple[str, str]]:
    """Yield (identifier, text) for each text in full, with a title, and as its first paragraph (the licence grant)."""
    for licence, text in _TEXTS:
        for variant in dict.fromkeys(
            (text, f"{licence} License\n{text}", text.partition("\n\n")[0])
        ):
            yield licence, variant
    for licence in FAMILIES["copyleft"]:
        base_id, _, version = licence.rpartition("-")
        for work_type in ("program", "library") if base_id in _GNU_NAMES else ():
            yield licence, _GNU_HEADER.format(
                work=work_type, name=_GNU_NAMES[base_id], version=version
            )


def iter_full_texts() -> Iterator[tuple[str, str]]:
    """Yield (identifier, text) for the long licences, with and without any appendix after their terms."""
    for file in resources.files("feedloom.llm").joinpath("licence_files").iterdir():
        licence, text = file.name.removesuffix(".txt"), file.read_text(encoding="utf-8")
        terms, end_marker, _ = text.partition(_END_OF_TERMS)
        yield from (
            (licence, variant)
            for variant in dict.fromkeys((text, terms + end_marker, terms))
        )
        if licence == "Unlicense":
            yield licence, f"{text}\n{_UNLICENSE_LINK}"


def iter_licence_names() -> Iterator[tuple[str, str]]:
    """Yield (identifier, name) for each alias that a notice may use for a licence."""
    for licence in (licence for family in FAMILIES.values() for licence in family):
        base_id, _, version = licence.rpartition("-")
        yield licence, licence
        if base_id.startswith("CC-"):
            terms = " ".join(_CC_TERMS[term] for term in base_id.split("-")[1:])
            jurisdiction = "International" if version == "4.0" else "Unported"
            yield from (
                (licence, f"Creative Commons {terms} {version} {suffix}")
                for suffix in ("", jurisdiction)
            )
        titles = {"Apache": "Apache License", "MPL": "Mozilla Public License"}
        titles |= {
            gnu_id: f"GNU {name} Public License" for gnu_id, name in _GNU_NAMES.items()
        }
        if base_id in titles:
            for version_label in dict.fromkeys((version, version.removesuffix(".0"))):
                yield from (
                    (licence, f"{titles[base_id]}{sep}{version_label}")
                    for sep in (" ", ", version ", " v")
                )
        if base_id in _GNU_NAMES:
            yield from (
                (licence, f"{licence}-{suffix}") for suffix in ("only", "or-later")
            )
