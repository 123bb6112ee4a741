"""Texts of licences, and the notices by which documents refer to licences.

Short licences are written here; the long ones are files named after their SPDX ids in the
folder ``licenses``.
"""

from importlib import resources

_AS_IS = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY
DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO,
PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION)
HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING
NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE
POSSIBILITY OF SUCH DAMAGE."""

_TWO_CLAUSES = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the
following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and
the following disclaimer in the documentation and/or other materials provided with the distribution."""

_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission."""

_ISC_DISCLAIMER = """
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR
ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE,
DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN
CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

_GRANT = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"

_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following
conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions
of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED
TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL
THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER
DEALINGS IN THE SOFTWARE."""

#: Ends the terms of licences that go on with advice on how to apply them, which copies often leave out.
_END = "END OF TERMS AND CONDITIONS"

#: Short licences by SPDX id, each also with its usual title.
_BODIES = {
    "MIT": ("MIT License", _MIT),
    "ISC": (
        "ISC License",
        _GRANT + ", provided that the above copyright notice and this permission notice appear in all copies." + _ISC_DISCLAIMER,
    ),
    "0BSD": ("BSD Zero Clause License", _GRANT + "." + _ISC_DISCLAIMER),
    "BSD-2-Clause": ("BSD 2-Clause License", _TWO_CLAUSES + _AS_IS),
    "BSD-3-Clause": ("BSD 3-Clause License", _TWO_CLAUSES + _THIRD_CLAUSE + _AS_IS),
}

#: Names under which notices refer to licences, by SPDX id.
_NAMES = {
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache-2.0"),
    "MIT": ("MIT License", "MIT"),
    "ISC": ("ISC License", "ISC"),
    "BSD-2-Clause": ("BSD 2-Clause License", "BSD-2-Clause"),
    "BSD-3-Clause": ("BSD 3-Clause License", "BSD-3-Clause"),
    "MPL-2.0": ("Mozilla Public License, Version 2.0", "Mozilla Public License 2.0", "MPL-2.0"),
} | {
    f"{short}-{version}": (f"GNU {name} General Public License, version {version[0]}", f"GNU {short} v{version[0]}", f"{short}-{version}")
    for short, name, versions in (("GPL", "", ("2.0", "3.0")), ("LGPL", "Lesser", ("3.0",)), ("AGPL", "Affero", ("3.0",)))
    for version in versions
} | {
    f"CC-{terms}-{version}": (f"CC {terms} {version}", f"Creative Commons {terms} {version}", f"CC-{terms}-{version}")
    for terms in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND")
    for version in ("3.0", "4.0")
}

_NOTICES = (
    "{}",
    "SPDX-License-Identifier: {}",
    "License: {}",
    "Licensed under {}",
    "Licensed under the {}",
    "Released under the {}",
    "This work is licensed under {}",
    "This work is licensed under the {}",
    "This file is licensed under the {}",
)


def _long_texts() -> list[tuple[str, str]]:
    """(SPDX id, text) of the long licences, with and without what follows their terms."""
    found = []
    for file in (resources.files("salesmart.llm") / "licenses").iterdir():
        text = file.read_text(encoding="utf-8")
        terms, end, _ = text.partition(_END)
        found += [(file.name.removesuffix(".txt"), part) for part in dict.fromkeys((text, terms, terms + end))]
    return found


def known_texts() -> list[tuple[str, str]]:
    """(SPDX id, text) of every known licence text and notice."""
    bodies = [(key, text) for key, (title, body) in _BODIES.items() for text in (body, f"{title}\n{body}")]
    notices = [(key, n.format(name)) for key, names in _NAMES.items() for name in names for n in _NOTICES]
    return bodies + _long_texts() + notices
