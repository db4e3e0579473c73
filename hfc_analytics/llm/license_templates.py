"""Templates for common licences, as (SPDX identifier, text) pairs.

Licences in the same family can differ by a single word or digit. Square brackets mark the required phrases that
distinguish them.
"""

from collections.abc import Iterator
from itertools import product

# Versions and name patterns for each licence family. "{}" is the version placeholder.
_LICENSE_FAMILIES = {
    "AGPL": (
        ("3.0",),
        (
            "GNU Affero General Public License, version {}",
            "GNU AGPL v{}",
            "AGPL v{}",
            "AGPLv{}",
        ),
    ),
    "Apache": (
        ("1.0", "1.1", "2.0"),
        ("Apache License, Version {}", "Apache License {}", "Apache {}"),
    ),
    "Artistic": (
        ("1.0", "2.0"),
        ("Artistic License, version {}", "Artistic License {}"),
    ),
    "EPL": (
        ("1.0", "2.0"),
        ("Eclipse Public License, version {}", "Eclipse Public License v{}"),
    ),
    "GFDL": (("1.1", "1.2", "1.3"), ("GNU Free Documentation License, Version {}",)),
    "GPL": (
        ("1.0", "2.0", "3.0"),
        ("GNU General Public License, version {}", "GNU GPL v{}", "GPL v{}", "GPLv{}"),
    ),
    "LGPL": (
        ("2.0", "2.1", "3.0"),
        ("GNU Lesser General Public License, version {}", "LGPL v{}", "LGPLv{}"),
    ),
    "MPL": (
        ("1.1", "2.0"),
        ("Mozilla Public License, version {}", "Mozilla Public License {}", "MPL {}"),
    ),
}

# Creative Commons licence abbreviations, full names and versions.
_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}
_CREATIVE_COMMONS_VERSIONS = ("3.0", "4.0")

# Names of unversioned and single-version licences.
_OTHER_NAMES = {
    "BSD-2-Clause": ("BSD 2-Clause License",),
    "BSD-3-Clause": ("BSD 3-Clause License",),
    "CC0-1.0": ("CC0 1.0",),
    "ISC": ("ISC License",),
    "LicenseRef-AGPL-Unversioned": ("GNU Affero General Public License", "AGPL"),
    "LicenseRef-GPL-Unversioned": ("GNU General Public License", "GPL"),
    "LicenseRef-LGPL-Unversioned": ("GNU Lesser General Public License", "LGPL"),
    "MIT": ("MIT License",),
    "MIT-0": ("MIT No Attribution License",),
}

# One-line notices have the form "<verb> <connector> <licence name>".
_NOTICE_VERBS = ("Licensed", "Released", "Distributed")
_NOTICE_CONNECTORS = ("under", "under a", "under the", "under the terms of the")

# Paragraphs shared by several licences or headers.
_BSD_CONDITIONS = """
    Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
    following conditions are met:
    1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
    disclaimer.
    2. Redistributions [in binary form] must reproduce the above copyright notice, this list of conditions and the
    following disclaimer in the documentation and/or other materials provided with the distribution.
"""
_BSD_ADVERTISING = """
    3. All [advertising materials] mentioning features or use of this software must display the following
    acknowledgement: This product includes software developed by the organization.
"""
_BSD_ENDORSEMENT = """
    3. Neither the name of the copyright holder nor the names of its contributors may be used to [endorse or promote]
    products derived from this software without specific prior written permission.
"""
_BSD_DISCLAIMER = """
    THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
    INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
    DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
    SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
    SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
    WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE
    USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
_GNU_HEADER = """
    This program is free software: you can redistribute it and/or modify it under the terms of the [{name}] as published
    by the Free Software Foundation, either [version {version}] of the License, or (at your option) any later version.
"""

# The full texts of the short licences, and the standard file headers of the long ones.
_LICENSE_TEXTS = {
    "Apache-2.0": """
        Licensed under the [Apache License, Version 2.0] (the "License"); you may not use this file except in compliance
        with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
        Unless required by applicable law or agreed to in writing, software distributed under the License is
        distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See
        the License for the specific language governing permissions and limitations under the License.
    """,
    "Artistic-1.0": """
        The intent of this document is to state the [conditions under which a Package] may be copied, such that the
        Copyright Holder maintains some semblance of [artistic control] over the development of the package
    """,
    "BSD-2-Clause": _BSD_CONDITIONS + _BSD_DISCLAIMER,
    "BSD-3-Clause": _BSD_CONDITIONS + _BSD_ENDORSEMENT + _BSD_DISCLAIMER,
    "BSD-4-Clause": _BSD_CONDITIONS
    + _BSD_ADVERTISING
    + _BSD_ENDORSEMENT.replace("3.", "4.")
    + _BSD_DISCLAIMER,
    "ISC": """
        Permission to use, copy, modify, and/or distribute this software [for any purpose] with or without fee is hereby
        granted, [provided that] the above copyright notice and this permission notice appear in all copies.
        THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING
        ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
        DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
        PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION
        WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.
    """,
    "LicenseRef-All-Rights-Reserved": "[All rights reserved].",
    "MIT": """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software [without restriction], including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or [sell copies] of the
        Software, and to permit persons to whom the Software is furnished to do so, subject to the following
        conditions:
        The above copyright notice and this permission notice [shall be included] in all copies or substantial portions
        of the Software.
        THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED
        TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL
        THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
        CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER
        DEALINGS IN THE SOFTWARE.
    """,
    "MPL-2.0": """
        This Source Code Form is subject to the terms of the [Mozilla Public License, v. 2.0]. If a copy of the MPL was
        not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
    """,
    "Unlicense": "This is [free and unencumbered] software released into the [public domain].",
}

# Name, version and date from the title of each GNU licence's full text.
_GNU_TITLES = {
    "AGPL-3.0": ("GNU Affero General Public License", "3", "19 November 2007"),
    "GFDL-1.2": ("GNU Free Documentation License", "1.2", "November 2002"),
    "GFDL-1.3": ("GNU Free Documentation License", "1.3", "3 November 2008"),
    "GPL-1.0": ("GNU General Public License", "1", "February 1989"),
    "GPL-2.0": ("GNU General Public License", "2", "June 1991"),
    "GPL-3.0": ("GNU General Public License", "3", "29 June 2007"),
    "LGPL-2.0": ("GNU Library General Public License", "2", "June 1991"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1", "February 1999"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3", "29 June 2007"),
}

# The titles of other long licences' full texts.
_OTHER_TITLES = {
    "Apache-2.0": "Apache License, Version 2.0, January 2004",
    "Artistic-2.0": "The Artistic License 2.0. Copyright",
    "CC0-1.0": "Creative Commons Legal Code: CC0 1.0 Universal",
    "MPL-1.1": "Mozilla Public License Version 1.1: 1. Definitions",
    "MPL-2.0": "Mozilla Public License Version 2.0: 1. Definitions",
}


def _names() -> Iterator[tuple[str, str]]:
    for family, (versions, patterns) in _LICENSE_FAMILIES.items():
        for version, pattern in product(versions, patterns):
            yield f"{family}-{version}", pattern.format(
                version.removesuffix(".0") if "GPL" in family else version
            )
    for (abbreviation, full_name), version in product(
        _CREATIVE_COMMONS_TERMS.items(), _CREATIVE_COMMONS_VERSIONS
    ):
        for name in (f"CC {abbreviation}", f"Creative Commons {full_name}"):
            yield f"CC-{abbreviation}-{version}", f"{name} {version}"
    for spdx_id, names in _OTHER_NAMES.items():
        yield from product([spdx_id], names)


def _generate_templates() -> Iterator[tuple[str, str]]:
    yield from _LICENSE_TEXTS.items()
    for spdx_id, (name, version, release_date) in _GNU_TITLES.items():
        yield spdx_id, f"[{name}, Version {version}, {release_date}]"
        yield spdx_id, _GNU_HEADER.format(name=name, version=version)
    for spdx_id, title in _OTHER_TITLES.items():
        yield spdx_id, f"[{title}]"
    for (spdx_id, name), verb, connector in product(
        _names(), _NOTICE_VERBS, _NOTICE_CONNECTORS
    ):
        yield spdx_id, f"{verb} [{connector} {name}]."
    for spdx_id in sorted({*_LICENSE_TEXTS, *dict(_names())}):
        yield spdx_id, f"[SPDX-License-Identifier: {spdx_id}]"


TEMPLATES: tuple[tuple[str, str], ...] = tuple(_generate_templates())
