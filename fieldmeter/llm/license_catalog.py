"""Built-in license texts and notices, keyed by SPDX identifier.

Short licenses and standard headers are included in full, without their copyright lines. Long ones, such
as the full GPL, can be loaded from files with ``licenses.read_catalog``.
"""

from collections.abc import Iterator
from itertools import product

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS
OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted"""
_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"
_ISC_DISCLAIMER = """. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR
ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH
THE USE OR PERFORMANCE OF THIS SOFTWARE."""

_BSD_CLAUSES = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution.
"""
_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.
"""
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN
ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on
an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License."""

_MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

_GNU_HEADER = """This {work} is free software: you can redistribute it and/or modify it under the terms of the
GNU {family} Public License as published by the Free Software Foundation, either version {version} of the License,
or (at your option) any later version."""

# (SPDX identifier, title, text) for each license or standard header included in full.
FULL_TEXTS = (
    ("MIT", "MIT License", _MIT),
    ("ISC", "ISC License", _ISC_GRANT + _ISC_CONDITION + _ISC_DISCLAIMER),
    ("0BSD", "BSD Zero Clause License", _ISC_GRANT + _ISC_DISCLAIMER),
    ("BSD-2-Clause", "BSD 2-Clause License", _BSD_CLAUSES + _BSD_DISCLAIMER),
    (
        "BSD-3-Clause",
        "BSD 3-Clause License",
        _BSD_CLAUSES + _BSD_THIRD_CLAUSE + _BSD_DISCLAIMER,
    ),
    ("Apache-2.0", "Apache License 2.0", _APACHE_HEADER),
    ("MPL-2.0", "Mozilla Public License 2.0", _MPL_HEADER),
)

# (abbreviation, family, versions) for each GNU license.
GNU_LICENSES = (
    ("GPL", "General", "2.0 3.0"),
    ("LGPL", "Lesser General", "2.1 3.0"),
    ("AGPL", "Affero General", "3.0"),
)

# Creative Commons license codes and the full name of each term.
CREATIVE_COMMONS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
    "NC": "NonCommercial",
}

# One-line notices have the form "<subject> <verb> under [the] <license name>".
NOTICE_SUBJECTS = (
    "",
    "This work is",
    "This project is",
    "This software is",
    "This file is",
    "Content is",
)
NOTICE_VERBS = ("licensed", "released", "distributed", "available")

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"


def iter_license_texts() -> Iterator[tuple[str, str]]:
    """Yield ``(license_id, text)`` for every recognized variant of each license."""
    yield ALL_RIGHTS_RESERVED, "All rights reserved."
    for license_id, title, text in FULL_TEXTS:
        headings = ("", title, f"The {title}", f"The {title} ({license_id})")
        for heading, rights_notice in product(headings, ("", "All rights reserved.")):
            yield license_id, f"{heading}\n{rights_notice}\n{text}"
    for (abbrev, family, versions), work in product(
        GNU_LICENSES, ("program", "library")
    ):
        for version in versions.split():
            yield f"{abbrev}-{version}-or-later", _GNU_HEADER.format(
                work=work, family=family, version=version
            )
    for (license_id, name), subject, verb, article in product(
        _iter_license_names(), NOTICE_SUBJECTS, NOTICE_VERBS, ("", "the")
    ):
        yield license_id, f"{subject} {verb} under {article} {name}"
    for license_id in dict(_iter_license_names()):
        # Legacy SPDX tags omit the "-only" suffix for single-version GNU licenses.
        for tag in dict.fromkeys([license_id, license_id.removesuffix("-only")]):
            yield license_id, f"SPDX-License-Identifier: {tag}"


def _iter_license_names() -> Iterator[tuple[str, str]]:
    for license_id, title, _ in FULL_TEXTS:
        yield from product([license_id], [license_id, f"{license_id} License", title])
    for abbrev, family, versions in GNU_LICENSES:
        for version, name in product(
            versions.split(), (abbrev, f"GNU {abbrev}", f"GNU {family} Public License")
        ):
            yield f"{abbrev}-{version}-only", f"{name} {version}"
            yield f"{abbrev}-{version}-or-later", f"{name} {version} or later"
    for terms, version in product(CREATIVE_COMMONS, ("3.0", "4.0")):
        full_name = f"Creative Commons {' '.join(CREATIVE_COMMONS_TERMS[term] for term in terms.split('-'))} {version}"
        names = [
            f"CC {terms} {version}",
            full_name,
            f"{full_name} License",
            f"{full_name} International License",
        ]
        yield from product([f"CC-{terms}-{version}"], names)
    yield from product(["CC0-1.0"], ["CC0", "CC0 1.0", "CC0 1.0 Universal"])
    yield "Unlicense", "Unlicense"
