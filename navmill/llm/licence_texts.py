"""Default catalogue of recognised licence texts and notices."""

from itertools import product
from typing import NamedTuple


class KnownText(NamedTuple):
    """A licence text or notice with its SPDX identifier and licence family."""

    licence: str
    family: str
    text: str


# Licence families, ordered from least to most restrictive.
FAMILIES = ("public-domain", "permissive", "copyleft", "restricted", "proprietary")
RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Full texts of short licences and standard notices for longer ones.
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted{condition}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE
OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE."""

_ISC_CONDITION = """, provided that the above copyright notice and this permission notice appear in
all copies"""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution.

{third_clause}

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF
THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""

_APACHE_NOTICE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License."""

_GNU_NOTICE = """This program is free software: you can redistribute it and/or modify it under the
terms of the {title} as published by the Free Software Foundation, either version {version} of the
License, or (at your option) any later version."""

_MOZILLA_NOTICE = """This Source Code Form is subject to the terms of the Mozilla Public License,
v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/."""

_UNLICENSE_NOTICE = (
    "This is free and unencumbered software released into the public domain."
)

# Each entry is (SPDX identifier, family, names used in one-line notices, standard text).
_SOFTWARE_LICENCES = (
    ("MIT", "permissive", ["MIT License"], MIT),
    ("ISC", "permissive", ["ISC License"], _ISC.format(condition=_ISC_CONDITION)),
    ("0BSD", "permissive", ["BSD Zero Clause License"], _ISC.format(condition="")),
    (
        "BSD-2-Clause",
        "permissive",
        ["BSD 2-Clause License"],
        _BSD.format(third_clause=""),
    ),
    (
        "BSD-3-Clause",
        "permissive",
        ["BSD 3-Clause License"],
        _BSD.format(third_clause=_BSD_THIRD_CLAUSE),
    ),
    (
        "Apache-2.0",
        "permissive",
        ["Apache License 2.0", "Apache License, Version 2.0"],
        _APACHE_NOTICE,
    ),
    (
        "MPL-2.0",
        "copyleft",
        ["Mozilla Public License 2.0", "Mozilla Public License, Version 2.0"],
        _MOZILLA_NOTICE,
    ),
    ("Unlicense", "public-domain", [], _UNLICENSE_NOTICE),
)

_GNU_LICENCES = (
    ("GPL", "GNU General Public License", ("2.0", "3.0")),
    ("LGPL", "GNU Lesser General Public License", ("2.1", "3.0")),
    ("AGPL", "GNU Affero General Public License", ("3.0",)),
)

_CREATIVE_COMMONS = (
    ("BY", "Attribution", "permissive"),
    ("BY-SA", "Attribution-ShareAlike", "copyleft"),
    ("BY-ND", "Attribution-NoDerivatives", "restricted"),
    ("BY-NC", "Attribution-NonCommercial", "restricted"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "restricted"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "restricted"),
)


def _build_known_texts(
    licence: str, family: str, names: list[str], body: str = ""
) -> list[KnownText]:
    texts = [f"SPDX-License-Identifier: {licence}"]
    texts += [
        f"Licensed under {name}{suffix}"
        for name in [licence, *names]
        for suffix in ("", " License")
    ]
    titles = map("".join, product(("", "The "), names, ("", f" ({licence})")))
    texts += [f"{title}\n{body}" for title in ["", *titles] if body]
    return [KnownText(licence, family, text) for text in texts]


def standard_catalogue() -> list[KnownText]:
    """Return full licence texts (with and without titles), standard notices and one-line notices."""
    catalogue = [KnownText(RIGHTS_RESERVED, "proprietary", "All rights reserved.")]
    catalogue += [
        KnownText("Apache-2.0", "permissive", _APACHE_NOTICE.partition("\n\n")[0])
    ]
    catalogue += _build_known_texts(
        "CC0-1.0", "public-domain", ["CC0", "CC0 1.0 Universal"]
    )
    for entry in _SOFTWARE_LICENCES:
        catalogue += _build_known_texts(*entry)
    for short_name, title, versions in _GNU_LICENCES:
        for version in versions:
            short_version = version.removesuffix(".0")
            version_labels = [
                f"{prefix}{v}"
                for prefix in ("", "v", "version ")
                for v in (version, short_version)
            ]
            names = [
                f"{name} {label}"
                for name in (short_name, title)
                for label in version_labels
            ]
            notice = _GNU_NOTICE.format(title=title, version=short_version)
            licence = f"{short_name}-{version}"
            variants = [
                f"SPDX-License-Identifier: {licence}-{suffix}"
                for suffix in ("only", "or-later")
            ]
            variants += [notice.replace("This program", "This library")]
            catalogue += _build_known_texts(licence, "copyleft", names, notice)
            catalogue += [KnownText(licence, "copyleft", text) for text in variants]
    for short_name, title, family in _CREATIVE_COMMONS:
        for version in ("2.0", "3.0", "4.0"):
            name = f"Creative Commons {title} {version}"
            catalogue += _build_known_texts(
                f"CC-{short_name}-{version}", family, [name, f"{name} International"]
            )
    return catalogue
