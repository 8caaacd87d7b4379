"""Standard texts of common licences and licence notices, labelled with their SPDX identifiers."""

from typing import NamedTuple


class Template(NamedTuple):
    """A licence text or notice. A template that does not end in a full stop or colon must occupy a whole line.

    ``subject`` is a full licence's word for the work; a following sentence that mentions it is an additional term.
    An excerpt identifies which licence a text derives from, but never confirms a match.
    A rider restricts the rights a licence grants, wherever it appears in the text.
    """

    license: str
    text: str
    subject: str | None = None
    is_excerpt: bool = False
    is_rider: bool = False

    @property
    def is_listed(self) -> bool:
        """Whether this is an SPDX-listed public licence rather than a ``LicenseRef`` reservation of rights."""
        return not self.license.startswith("LicenseRef")


_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"""

_MIT_TERMS = """The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met:"""

_BSD_NOTICES = """1. Redistributions of source code must retain the above copyright notice, this list of conditions and
the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""

_BSD_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY
OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""

_ISC_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY
SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE
USE OR PERFORMANCE OF THIS SOFTWARE."""

_APACHE_NOTICE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

_GNU = {
    "GPL-2.0": ("General", "2"),
    "GPL-3.0": ("General", "3"),
    "LGPL-2.1": ("Lesser General", "2.1"),
    "LGPL-3.0": ("Lesser General", "3"),
    "AGPL-3.0": ("Affero General", "3"),
}

# Restrictions that are commonly added to a licence as standalone sentences.
_RESTRICTION_CLAUSES = {
    "Non-Commercial": (
        "Not for commercial use.",
        "For non-commercial use only.",
        "Commercial use is prohibited.",
        "Commercial use is not permitted.",
        "May not be used for commercial purposes.",
    ),
    "Limited-Use": (
        "For personal use only.",
        "For internal use only.",
        "For research purposes only.",
        "The Software shall be used for Good, not Evil.",
    ),
    "No-Redistribution": (
        "Do not redistribute.",
        "Not for redistribution.",
        "Redistribution is prohibited.",
    ),
    "No-Training": (
        "Not for AI training.",
        "May not be used for AI training.",
        "May not be used to train.",
    ),
    "Commons-Clause": ("Commons Clause License Condition.",),
}

_TEXT_TEMPLATES = (
    Template("MIT", f"{_MIT_GRANT}\n\n{_MIT_TERMS}", "software"),
    Template(
        "BSD-2-Clause",
        f"{_BSD_GRANT}\n\n{_BSD_NOTICES}\n\n{_BSD_DISCLAIMER}",
        "software",
    ),
    Template(
        "BSD-3-Clause",
        f"{_BSD_GRANT}\n\n{_BSD_NOTICES}\n\n{_BSD_ENDORSEMENT}\n\n{_BSD_DISCLAIMER}",
        "software",
    ),
    Template("ISC", f"{_ISC_GRANT}\n\n{_ISC_DISCLAIMER}", "software"),
    Template("MIT", _MIT_GRANT, is_excerpt=True),
    Template("BSD-2-Clause", _BSD_GRANT, is_excerpt=True),
    Template("ISC", _ISC_GRANT, is_excerpt=True),
    Template("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    *(
        Template(f"LicenseRef-{name}", text, is_rider=True)
        for name, texts in _RESTRICTION_CLAUSES.items()
        for text in texts
    ),
    Template("MIT", "Released under the MIT License."),
    Template("MIT", "Licensed under the MIT License."),
    Template("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    Template("Apache-2.0", _APACHE_NOTICE, "software"),
    Template(
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    Template(
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    *(
        Template(f"CC-{terms}-4.0", f"Licensed under CC {terms} 4.0.")
        for terms in _CREATIVE_COMMONS
    ),
    *(
        Template(
            f"CC-{terms}-4.0",
            f"This work is licensed under a Creative Commons {name} 4.0 International License.",
        )
        for terms, name in _CREATIVE_COMMONS.items()
    ),
    *(
        Template(
            f"{license}-only",
            f"This work is licensed under the GNU {kind} Public License, version {version}.",
        )
        for license, (kind, version) in _GNU.items()
    ),
    *(
        Template(
            f"{license}-or-later",
            "This program is free software: you can redistribute it and/or modify it under the terms of the"
            f" GNU {kind} Public License as published by the Free Software Foundation, either version {version}"
            " of the License, or (at your option) any later version.",
        )
        for license, (kind, version) in _GNU.items()
    ),
)

_SPDX_LICENSE_IDS = dict.fromkeys(
    template.license for template in _TEXT_TEMPLATES if template.is_listed
)

TEMPLATES = (
    *_TEXT_TEMPLATES,
    *(
        Template(license, f"SPDX-License-Identifier: {license}")
        for license in _SPDX_LICENSE_IDS
    ),
)

# The only substitutions that do not change the licence terms, as (template wording, accepted variant) pairs.
EQUIVALENTS = (
    ("license", "licence"),
    ("licensed", "licenced"),
    ("sublicense", "sublicence"),
    ("noninfringement", "non infringement"),
    ("holder", "owner"),
    ("holder", "holders"),
    ("http", "https"),
)
