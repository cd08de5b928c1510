"""Default templates for license detection."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """Assigns ``label`` to blocks that contain enough of the words in ``text`` and the exact phrase ``wording``."""

    label: str
    text: str
    wording: str = ""


def name(label: str, text: str) -> Template:
    """Create an exact-phrase template, for text too short to match reliably as a set of words."""
    return Template(label, text, text)


# Phrases that name a license. The scan reports their positions in each text.
PHRASES = (
    name("mit", "under the MIT License"),
    name("apache-2", "Apache License, Version 2"),
    name("cc-by-nc", "CC BY-NC"),
)

# GNU licenses: label -> (title, version).
GNU_LICENSES = {
    "gpl-2": ("GNU General Public License", "2"),
    "gpl-3": ("GNU General Public License", "3"),
    "lgpl-2.1": ("GNU Lesser General Public License", "2.1"),
    "lgpl-3": ("GNU Lesser General Public License", "3"),
    "agpl-3": ("GNU Affero General Public License", "3"),
}
# Creative Commons licenses (label -> terms) and their versions.
CC_LICENSES = {
    "cc-by": "Attribution",
    "cc-by-nc": "Attribution-NonCommercial",
    "cc-by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
    "cc-by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "cc-by-nd": "Attribution-NoDerivatives",
    "cc-by-sa": "Attribution-ShareAlike",
}
CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")

NAMES = (
    *PHRASES,
    name("all-rights-reserved", "All rights reserved."),
    name("apache-2", "SPDX-License-Identifier: Apache-2.0"),
    name("bsd", "SPDX-License-Identifier: BSD"),
    name("cc0", "CC0 1.0 Universal"),
    name("mit", "SPDX-License-Identifier: MIT"),
    name("mpl-2", "Mozilla Public License, v. 2.0"),
    name(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    *(
        name(label, f"{title}, version {version}")
        for label, (title, version) in GNU_LICENSES.items()
    ),
    *(
        name(label, f"version {version} of the {title}")
        for label, (title, version) in GNU_LICENSES.items()
    ),
    *(name(label, f"SPDX-License-Identifier: {label}") for label in GNU_LICENSES),
    *(
        name(label, f"{label} {version}")
        for label in CC_LICENSES
        for version in CC_VERSIONS
    ),
    *(
        name(label, f"Creative Commons {terms} {v}")
        for label, terms in CC_LICENSES.items()
        for v in CC_VERSIONS
    ),
)

# The published texts and standard notices of common licenses.
MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:

Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN
AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE.
"""
APACHE = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on
an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License.
"""
MOZILLA = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""
GNU_GRANT = """
This program is free software: you can redistribute it and/or modify it under the terms of the {title} as published
by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.
"""
GNU_NOTICE = GNU_GRANT + """
This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {title} for more details.

You should have received a copy of the {title} along with this program.
"""
# The phrase that distinguishes the GNU notices, which differ only in title and version.
GNU_WORDING = (
    "{title} as published by the Free Software Foundation, either version {version}"
)

# Full notices, plus excerpts that are often quoted on their own.
NOTICES = (
    Template("apache-2", APACHE, "Apache License"),
    Template(
        "apache-2",
        APACHE[APACHE.index("You may obtain") : APACHE.index("Unless")],
        "LICENSE-2.0",
    ),
    Template("bsd", BSD),
    Template("bsd", BSD.partition(":")[0]),
    Template("isc", ISC, "with or without fee"),
    Template("isc", ISC.partition(", provided")[0], "with or without fee"),
    Template("mit", MIT),
    Template("mit", MIT.partition("(")[0]),
    Template("mpl-2", MOZILLA, "2.0"),
    *(
        Template(
            label,
            *(
                text.format(title=title, version=version)
                for text in (notice, GNU_WORDING)
            ),
        )
        for label, (title, version) in GNU_LICENSES.items()
        for notice in (GNU_NOTICE, GNU_GRANT)
    ),
)

TEMPLATES = (*NAMES, *NOTICES)
