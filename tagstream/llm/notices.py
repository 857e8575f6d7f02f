"""Public licence notices and full licence texts, by SPDX identifier."""

from importlib.resources import files

_GRANT = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
_ISC_END = (
    'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING '
    "ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, "
    "DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, "
    "WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE "
    "USE OR PERFORMANCE OF THIS SOFTWARE."
)
_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: Redistributions of source code must retain the above copyright notice, this list "
    "of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright "
    "notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)
_BSD_NAMES = (
    " Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission."
)
_BSD_ADVERTISING = (
    " All advertising materials mentioning features or use of this software must display the following acknowledgement: "
    "This product includes software developed by the organization."
)
_BSD_END = (
    ' THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, '
    "INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE "
    "DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, "
    "SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR "
    "SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, "
    "WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE "
    "OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)
_MIT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    'documentation files (the "Software"), to deal in the Software without restriction, including without '
    "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
    "the Software"
)
_MIT_END = (
    ", and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above "
    "copyright notice and this permission notice shall be included in all copies or substantial portions of the Software. "
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE '
    "WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR "
    "COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR "
    "OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."
)


def _named(*names: str) -> tuple[str, ...]:
    """The usual sentences that put a work under a licence of these names."""
    return tuple(s.format(n) for n in names for s in ("Licensed under the {}.", "Released under the {}.", "This work is licensed under the {}."))


def _gnu(kind: str, short: str, version: str, thing: str) -> tuple[str, ...]:
    """The header that GNU licences prescribe, and short notices."""
    header = (
        f"This {thing} is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} "
        f"as published by the Free Software Foundation, {{}}."
    )
    later = f"either version {version} of the License, or (at your option) any later version"
    named = _named(f"GNU {kind}, version {version}", f"GNU {short} v{version}", f"{short}-{version}")
    return (header.format(later), header.format(f"version {version} of the License"), *named)


def _creative_commons() -> dict[str, tuple[str, ...]]:
    """Notices of the six Creative Commons licences in each version."""
    kinds = {
        "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
        "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
        "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    }
    spelled = {"NonCommercial": "Non-Commercial", "ShareAlike": "Share Alike", "NoDerivatives": "NoDerivs"}
    out = {}
    for short, name in kinds.items():
        out[f"CC-{short}"] = (f"Licensed under CC {short}.", f"This work is licensed under a Creative Commons {name} License.")
    for version, area in (("1.0", "Generic"), ("2.0", "Generic"), ("2.5", "Generic"), ("3.0", "Unported"), ("4.0", "International")):
        for short, name in kinds.items():
            other = name
            for a, b in spelled.items():
                other = other.replace(a, b)
            out[f"CC-{short}-{version}"] = (
                f"Licensed under CC {short} {version}.",
                f"This work is licensed under CC {short} {version}.",
                f"This work is licensed under a Creative Commons {name} {version} {area} License.",
                f"This work is licensed under a Creative Commons {other} {version} {area} License.",
                f"Creative Commons {name} {version} {area} Public License",
                f"creativecommons.org/licenses/{short.lower()}/{version}",
            )
    return out


#: Notices as authors put them beside a work, and the whole text of short licences. Those that
#: leave version or variant open stand under the name of the family alone.
SHORT = {
    "Apache-2.0": (
        *_named("Apache License, Version 2.0"),
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
        'Unless required by applicable law or agreed to in writing, software distributed under the License is '
        'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
    ),
    "GPL-2.0": _gnu("General Public License", "GPL", "2", "program"),
    "GPL-3.0": _gnu("General Public License", "GPL", "3", "program"),
    "LGPL-2.0": _gnu("Library General Public License", "LGPL", "2", "library"),
    "LGPL-2.1": _gnu("Lesser General Public License", "LGPL", "2.1", "library"),
    "LGPL-3.0": _gnu("Lesser General Public License", "LGPL", "3", "library"),
    "AGPL-3.0": (
        *_gnu("Affero General Public License", "AGPL", "3", "program"),
        "GNU Affero General Public License Version 3, 19 November 2007",
    ),
    "MPL-1.1": (
        *_named("Mozilla Public License, version 1.1"),
        "The contents of this file are subject to the Mozilla Public License Version 1.1",
    ),
    "MPL-2.0": (
        *_named("Mozilla Public License, version 2.0"),
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at",
    ),
    "EPL-1.0": _named("Eclipse Public License, version 1.0"),
    "EPL-2.0": (
        *_named("Eclipse Public License, version 2.0"),
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
    ),
    "MIT": (*_named("MIT License"), _MIT, _MIT + _MIT_END),
    "ISC": (
        *_named("ISC License"),
        f"{_GRANT}, provided that the above copyright notice and this permission notice appear in all copies.",
        f"{_GRANT}, provided that the above copyright notice and this permission notice appear in all copies. {_ISC_END}",
    ),
    "0BSD": (f"{_GRANT}. {_ISC_END}",),
    "BSD-2-Clause": (*_named("BSD 2-Clause License"), _BSD, _BSD + _BSD_END),
    "BSD-3-Clause": (*_named("BSD 3-Clause License"), _BSD + _BSD_NAMES, _BSD + _BSD_NAMES + _BSD_END),
    "BSD-4-Clause": (_BSD + _BSD_ADVERTISING + _BSD_NAMES, _BSD + _BSD_ADVERTISING + _BSD_NAMES + _BSD_END),
    "Zlib": (
        *_named("zlib License"),
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held "
        "liable for any damages arising from the use of this software. Permission is granted to anyone to use this software "
        "for any purpose, including commercial applications, and to alter it and redistribute it freely",
    ),
    "BSL-1.0": (*_named("Boost Software License, Version 1.0"), "Distributed under the Boost Software License, Version 1.0."),
    "Unlicense": (
        *_named("Unlicense"),
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, "
        "use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any "
        "purpose, commercial or non-commercial, and by any means.",
    ),
    "CC0-1.0": (
        *_named("CC0 1.0 Universal"),
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
        "creativecommons.org/publicdomain/zero/1.0",
    ),
    "Apache": _named("Apache License"),
    "BSD": (
        *_named("BSD License"),
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    "GPL": _named("GNU General Public License", "GNU GPL"),
    "LGPL": _named("GNU Lesser General Public License", "GNU LGPL"),
    "AGPL": _named("GNU Affero General Public License", "GNU AGPL"),
    "MPL": _named("Mozilla Public License"),
    **_creative_commons(),
}


def all_notices() -> dict[str, tuple[str, ...]]:
    """The short notices, and the full texts kept beside this module."""
    out = dict(SHORT)
    for file in sorted(files("tagstream.llm").joinpath("license_texts").iterdir(), key=lambda f: f.name):
        name = file.name.removesuffix(".txt")
        out[name] = (*out.get(name, ()), file.read_text(encoding="utf-8"))
    return out
