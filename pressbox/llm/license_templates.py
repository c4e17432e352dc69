"""Templates for common licence texts and notices, keyed by SPDX id.

Square brackets mark required words, which distinguish a licence from similar ones.
"""

_BSD_TERMS = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution.
"""

_BSD_ENDORSEMENT = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.
"""

_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted, provided that the above copyright notice and this permission notice appear
in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""

_APACHE_HEADER = """
Licensed under the [Apache License], Version 2.0 (the "License"); you may not use this file except
in compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License
is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.
"""

_GNU_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the
[{name}] as published by the Free Software Foundation, either [version {version}] of the License,
or (at your option) any later version.
"""

_GNU_DISCLAIMER = """
This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name}
for more details.

You should have received a copy of the {name} along with this program.
"""

_CC0_WAIVER = """
To the greatest extent permitted by, but not in contravention of, applicable law, Affirmer hereby
overtly, fully, permanently, irrevocably and unconditionally waives, abandons, and surrenders all of
Affirmer's Copyright and Related Rights and associated claims and causes of action
"""

_MPL_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""


def _build_notices(*names: str) -> tuple[str, ...]:
    patterns = ("[under the] [{}]", "[under the] terms of the [{}]")
    return tuple(pattern.format(name) for name in names for pattern in patterns)


def _build_gnu_templates(
    code: str, name: str, version: str, date: str
) -> tuple[str, ...]:
    return (
        _GNU_HEADER.format(name=name, version=version),
        (_GNU_HEADER + _GNU_DISCLAIMER).format(name=name, version=version),
        f"[{name}] [Version {version}, {date}]",
        *_build_notices(
            f"{name}, version {version}", f"{name} v{version}", f"{code} v{version}"
        ),
    )


def _build_creative_commons_templates(
    code: str, terms: str
) -> dict[str, tuple[str, ...]]:
    return {
        f"CC-{code}-{version}": (
            f"licensed under a Creative [Commons {terms} {version}] {jurisdiction} License",
            f"under the Creative [Commons {terms} {version}]",
            f"under [CC {code} {version}]",
        )
        for version, jurisdiction in (("3.0", "Unported"), ("4.0", "International"))
    }


_LICENSE_TEXTS = {
    "AGPL-3.0": _build_gnu_templates(
        "AGPL", "GNU Affero General Public License", "3", "19 November 2007"
    ),
    "Apache-2.0": (
        _APACHE_HEADER,
        "[Apache License Version 2.0, January 2004]",
        *_build_notices(
            "Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"
        ),
    ),
    "BSD-2-Clause": (
        _BSD_TERMS + _BSD_DISCLAIMER,
        *_build_notices("BSD 2-Clause License", "2-Clause BSD License"),
    ),
    "BSD-3-Clause": (
        _BSD_TERMS + _BSD_ENDORSEMENT + _BSD_DISCLAIMER,
        *_build_notices("BSD 3-Clause License", "3-Clause BSD License"),
    ),
    **_build_creative_commons_templates("BY", "Attribution"),
    **_build_creative_commons_templates("BY-NC", "Attribution-NonCommercial"),
    **_build_creative_commons_templates(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
    ),
    **_build_creative_commons_templates(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
    ),
    **_build_creative_commons_templates("BY-ND", "Attribution-NoDerivatives"),
    **_build_creative_commons_templates("BY-SA", "Attribution-ShareAlike"),
    "CC0-1.0": (_CC0_WAIVER, "[CC0 1.0] Universal", "under [CC0 1.0]"),
    "GPL-2.0": _build_gnu_templates(
        "GPL", "GNU General Public License", "2", "June 1991"
    ),
    "GPL-3.0": _build_gnu_templates(
        "GPL", "GNU General Public License", "3", "29 June 2007"
    ),
    "ISC": (_ISC, *_build_notices("ISC License")),
    "LGPL-2.1": _build_gnu_templates(
        "LGPL", "GNU Lesser General Public License", "2.1", "February 1999"
    ),
    "LGPL-3.0": _build_gnu_templates(
        "LGPL", "GNU Lesser General Public License", "3", "29 June 2007"
    ),
    "MIT": (_MIT, *_build_notices("MIT License")),
    "MPL-2.0": (
        _MPL_HEADER,
        *_build_notices(
            "Mozilla Public License 2.0", "Mozilla Public License, version 2.0"
        ),
    ),
    "Unlicense": (
        "This is free and [unencumbered software] released into the public domain.",
    ),
}

TEMPLATES = {
    **{
        name: (*variants, f"[SPDX-License-Identifier: {name}]")
        for name, variants in _LICENSE_TEXTS.items()
    },
    "LicenseRef-All-Rights-Reserved": ("[All rights reserved]",),
}
