"""License notices by SPDX identifier: short wordings, source headers and whole license texts."""

from __future__ import annotations

from importlib.resources import files

#: Names that follow "under", "under the" or "terms of the" in short notices.
NAMES = {
    "AGPL-3.0-only": ("GNU Affero General Public License version 3", "GNU Affero General Public License v3.0",
                      "AGPLv3", "AGPL v3", "AGPL-3.0", "GNU AGPLv3"),
    "Apache-2.0": ("Apache License", "Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0", "Apache 2 license"),
    "BSD-2-Clause": ("BSD 2-Clause", "2-Clause BSD", "Simplified BSD License", "FreeBSD License"),
    "BSD-3-Clause": ("BSD License", "BSD 3-Clause", "3-Clause BSD", "New BSD License", "Modified BSD License"),
    "BSL-1.0": ("Boost Software License",),
    "CC0-1.0": ("CC0", "Creative Commons Zero", "Creative Commons CC0"),
    "EPL-2.0": ("Eclipse Public License 2.0", "Eclipse Public License v2.0", "Eclipse Public License, Version 2.0", "EPL-2.0"),
    "GPL-2.0-only": ("GNU General Public License version 2", "GNU General Public License v2.0", "GNU GPL version 2",
                     "GPL version 2", "GPLv2", "GPL v2", "GPL-2.0", "GNU GPLv2", "GNU GPL v2"),
    "GPL-2.0-or-later": ("GNU General Public License version 2 or later", "GNU General Public License v2.0 or later",
                         "GPL version 2 or later", "GPLv2 or later", "GPL v2 or later", "GPLv2+", "GPL-2.0+", "GPL-2.0-or-later"),
    "GPL-3.0-only": ("GNU General Public License version 3", "GNU General Public License v3.0", "GNU GPL version 3",
                     "GPL version 3", "GPLv3", "GPL v3", "GPL-3.0", "GNU GPLv3", "GNU GPL v3"),
    "GPL-3.0-or-later": ("GNU General Public License version 3 or later", "GNU General Public License v3.0 or later",
                         "GPL version 3 or later", "GPLv3 or later", "GPL v3 or later", "GPLv3+", "GPL-3.0+", "GPL-3.0-or-later"),
    "ISC": ("ISC License",),
    "LGPL-2.1-only": ("GNU Lesser General Public License version 2.1", "GNU Lesser General Public License v2.1",
                      "LGPL version 2.1", "LGPLv2.1", "LGPL v2.1", "LGPL-2.1"),
    "LGPL-2.1-or-later": ("GNU Lesser General Public License version 2.1 or later", "LGPLv2.1+", "LGPL-2.1+",
                          "LGPLv2.1 or later", "LGPL-2.1-or-later"),
    "LGPL-3.0-only": ("GNU Lesser General Public License version 3", "GNU Lesser General Public License v3.0",
                      "LGPL version 3", "LGPLv3", "LGPL v3", "LGPL-3.0"),
    "LGPL-3.0-or-later": ("GNU Lesser General Public License version 3 or later", "LGPLv3+", "LGPL-3.0+",
                          "LGPLv3 or later", "LGPL-3.0-or-later"),
    "MIT": ("MIT License", "MIT Licence", "Expat License"),
    "MPL-2.0": ("Mozilla Public License 2.0", "Mozilla Public License, Version 2.0", "Mozilla Public License, v. 2.0", "MPL 2.0"),
    "Unlicense": ("Unlicense",),
    "Zlib": ("zlib License",),
}
#: Further identifiers that stand in SPDX tags.
TAGS = ("0BSD", "AGPL-3.0-or-later", "MIT-0")
#: Creative Commons licenses by what they ask for, with version 3.0 and 4.0 each.
CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

_GNU_HEADER = (
    "This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published "
    "by the Free Software Foundation, {version}. This {work} is distributed in the hope that it will be useful, but WITHOUT "
    "ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU "
    "{name} for more details.")
_GNU = (("GPL-2.0", "General Public License", "2"), ("GPL-3.0", "General Public License", "3"),
        ("LGPL-2.0", "Library General Public License", "2"), ("LGPL-2.1", "Lesser General Public License", "2.1"),
        ("LGPL-3.0", "Lesser General Public License", "3"), ("AGPL-3.0", "Affero General Public License", "3"))

_MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the \"Software\"), to deal in the Software without restriction")
_MIT_RIGHTS = (
    f"{_MIT_GRANT}, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
    "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so")
_MIT_WARRANTY = (
    "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE "
    "WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR "
    "COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR "
    "OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.")
_ISC_GRANT = ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
              "hereby granted")
_ISC_WARRANTY = (
    "THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL "
    "IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, "
    "INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN "
    "ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF "
    "THIS SOFTWARE.")
_BSD_OPENING = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
                "the following conditions are met:")
_BSD_TWO = (
    f"{_BSD_OPENING} 1. Redistributions of source code must retain the above copyright notice, this list of conditions and "
    "the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.")
_BSD_THREE = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
    "derived from this software without specific prior written permission.")
_BSD_WARRANTY = (
    "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, "
    "INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE "
    "DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, "
    "SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; "
    "LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN "
    "CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS "
    "SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.")

#: Headers and short license texts as authors put them into works.
HEADERS = (
    ("0BSD", f"{_ISC_GRANT}. {_ISC_WARRANTY}"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at"),
    ("BSD-2-Clause", _BSD_TWO),
    ("BSD-2-Clause", f"{_BSD_TWO} {_BSD_WARRANTY}"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license."),
    ("BSD-3-Clause", _BSD_OPENING),
    ("BSD-3-Clause", f"{_BSD_TWO} {_BSD_THREE}"),
    ("BSD-3-Clause", f"{_BSD_TWO} {_BSD_THREE} {_BSD_WARRANTY}"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to "
                "this work."),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License "
                "2.0 which is available at"),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("ISC", f"{_ISC_GRANT}, provided that the above copyright notice and this permission notice appear in all copies."),
    ("ISC", f"{_ISC_GRANT}, provided that the above copyright notice and this permission notice appear in all copies. "
            f"{_ISC_WARRANTY}"),
    ("MIT", "Released under the MIT License."),
    ("MIT", _MIT_GRANT),
    ("MIT", f"{_MIT_RIGHTS}, subject to the following conditions: The above copyright notice and this permission notice shall "
            f"be included in all copies or substantial portions of the Software. {_MIT_WARRANTY}"),
    ("MIT-0", f"{_MIT_RIGHTS}. {_MIT_WARRANTY}"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
                  "publish, use, compile, sell, or distribute this software, either in source code form or as a compiled "
                  "binary, for any purpose, commercial or non-commercial, and by any means."),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held "
             "liable for any damages arising from the use of this software. Permission is granted to anyone to use this "
             "software for any purpose, including commercial applications, and to alter it and redistribute it freely"),
)


def _creative_commons() -> list[tuple[str, str]]:
    found = []
    for code, name in CREATIVE_COMMONS.items():
        for version, place in (("4.0", "International"), ("3.0", "Unported")):
            license = f"CC-{code}-{version}"
            full = f"Creative Commons {name} {version} {place}"
            found += [(license, text) for text in (
                f"This work is licensed under a {full} License.", f"under a {full} License", f"under the {full} License",
                f"under a Creative Commons {name} {version}", f"Licensed under CC {code} {version}.", f"under CC {code} {version}",
                f"under a CC {code} {version} license", f"SPDX-License-Identifier: {license}",
                f"creativecommons.org/licenses/{code}/{version}")]
        found.append((f"CC-{code}-4.0", (
            f"Creative Commons {name} 4.0 International Public License By exercising the Licensed Rights (defined below), You "
            f"accept and agree to be bound by the terms and conditions of this Creative Commons {name} 4.0 International "
            "Public License")))
    return found


def _texts() -> list[tuple[str, str]]:
    """Whole license texts. That of the AGPL is the GPL's with another name, which is near enough to know it by."""
    found = [(f.name.removesuffix(".txt"), f.read_text(encoding="utf-8"))
             for f in files(__package__).joinpath("license_texts").iterdir() if f.name.endswith(".txt")]
    gpl = dict(found)["GPL-3.0-only"]
    return [*found, ("AGPL-3.0-only", gpl.replace("GNU General", "GNU Affero General").replace("GNU GENERAL", "GNU AFFERO GENERAL"))]


def all_notices() -> list[tuple[str, str]]:
    """Every known notice as (SPDX identifier, text)."""
    found = [*HEADERS, *_creative_commons(), *_texts()]
    for license, names in NAMES.items():
        found += [(license, f"{before} {name}") for name in names for before in ("under", "under the", "terms of the")]
    for license in (*NAMES, *TAGS):
        found.append((license, f"SPDX-License-Identifier: {license}"))
        if license.endswith(("-only", "-or-later")):
            old = license.removesuffix("-only").replace("-or-later", "+")
            found.append((license, f"SPDX-License-Identifier: {old}"))
    for license in ("MIT", "Apache-2.0"):
        found += [(license, f"SPDX-License-Identifier: {both}") for both in ("MIT OR Apache-2.0", "Apache-2.0 OR MIT")]
    for license, name, version in _GNU:
        for work in ("program", "library"):
            found.append((f"{license}-only", _GNU_HEADER.format(work=work, name=name, version=f"version {version} of the License")))
            found.append((f"{license}-or-later", _GNU_HEADER.format(
                work=work, name=name, version=f"either version {version} of the License, or (at your option) any later version")))
    # the first sentence often stands alone
    found += [(license, text.split(" is distributed in the hope")[0].rsplit(".", 1)[0]) for license, text in found
              if " is distributed in the hope" in text and len(text) < 1000]
    return sorted(set(found))
