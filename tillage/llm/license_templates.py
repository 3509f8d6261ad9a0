"""Templates for common licence texts, file headers and one-line notices, by SPDX identifier.

Braces mark a required phrase, which distinguishes a licence from similar ones and must match word for word.
"""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A text template for a `license`. Its `form` is the full `text`, a file `header` or a short `notice`."""

    license: str
    form: str
    wording: str


MIT = """
Permission is hereby granted, {free of charge}, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose {with or without fee} is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""

_BSD_CONDITIONS = """
Redistribution and use in {source and binary forms}, with or without modification, are permitted provided that the
following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution.
"""
_BSD_ENDORSEMENT = """
Neither the name of the copyright holder nor the names of its contributors may be used to {endorse or promote} products
derived from this software without specific prior written permission.
"""
_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
BSD_2 = _BSD_CONDITIONS + _BSD_DISCLAIMER
BSD_3 = _BSD_CONDITIONS + _BSD_ENDORSEMENT + _BSD_DISCLAIMER

APACHE_HEADER = """
Licensed under the {Apache License, Version 2.0} (the "License"); you may not use this file except in compliance with
the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License.
"""

MPL_HEADER = """
This Source Code Form is subject to the terms of the {Mozilla Public License, v. 2.0}. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""

UNLICENSE_HEADER = """
This is {free and unencumbered software} released into the public domain. Anyone is free to copy, modify, publish, use,
compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose,
commercial or non-commercial, and by any means.
"""

# The name and version of each GNU licence. Their file headers are otherwise nearly identical.
_GNU_LICENSES = {
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}

# Suffixes of the Creative Commons Attribution variants, mapped from abbreviation to full name.
_CREATIVE_COMMONS = {
    "": "",
    "-SA": "-ShareAlike",
    "-ND": "-NoDerivatives",
    "-NC": "-NonCommercial",
    "-NC-SA": "-NonCommercial-ShareAlike",
    "-NC-ND": "-NonCommercial-NoDerivatives",
}

# Licence names as they appear in one-line notices.
_LICENSE_NAMES = (
    ("MIT", "the {MIT License}"),
    ("ISC", "the {ISC License}"),
    ("BSD-2-Clause", "the {BSD 2-Clause} License"),
    ("BSD-3-Clause", "the {BSD 3-Clause} License"),
    ("Apache-2.0", "the {Apache License}, Version {2.0}"),
    ("Apache-2.0", "the {Apache 2.0} License"),
    ("MPL-2.0", "the {Mozilla Public License}, version {2.0}"),
    ("CC0-1.0", "{CC0} 1.0"),
    *(
        (license_id, f"the {{{name}}}, {{version {version}}}")
        for license_id, (name, version) in _GNU_LICENSES.items()
    ),
    *((f"CC-BY{suffix}-4.0", f"{{CC BY{suffix} 4.0}}") for suffix in _CREATIVE_COMMONS),
    *(
        (
            f"CC-BY{suffix}-4.0",
            f"a Creative Commons {{Attribution{full_suffix} 4.0}} International License",
        )
        for suffix, full_suffix in _CREATIVE_COMMONS.items()
    ),
)


def build_gnu_header(name: str, version: str) -> str:
    """Return the file header template for a GNU licence."""
    return f"""
This program is free software: you can redistribute it and/or modify it under the terms of the {{{name}}} as published
by the Free Software Foundation, either {{version {version} of}} the License, or (at your option) any later version.
This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details.
"""


TEMPLATES = (
    LicenseTemplate("MIT", "text", MIT),
    LicenseTemplate("ISC", "text", ISC),
    LicenseTemplate("BSD-2-Clause", "text", BSD_2),
    LicenseTemplate("BSD-3-Clause", "text", BSD_3),
    LicenseTemplate("Apache-2.0", "header", APACHE_HEADER),
    LicenseTemplate("MPL-2.0", "header", MPL_HEADER),
    LicenseTemplate("Unlicense", "header", UNLICENSE_HEADER),
    *(
        LicenseTemplate(license_id, "header", build_gnu_header(*args))
        for license_id, args in _GNU_LICENSES.items()
    ),
    *(
        LicenseTemplate(license_id, "notice", f"{verb} under {name}")
        for license_id, name in _LICENSE_NAMES
        for verb in ("Licensed", "Released")
    ),
    LicenseTemplate(
        "LicenseRef-All-Rights-Reserved", "notice", "{All rights reserved}"
    ),
)
