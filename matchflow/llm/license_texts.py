"""Texts that identify a licence: the short notices in common use, and some whole licences."""

from __future__ import annotations

#: Licence id and the names that notices use for it.
NAMES: dict[str, tuple[str, ...]] = {
    "MIT": ("MIT License",), "ISC": ("ISC License",), "Unlicense": ("Unlicense",), "Zlib": ("zlib License",),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0"),
    "BSD-2-Clause": ("BSD 2-Clause License", "Simplified BSD License"), "BSD-3-Clause": ("BSD 3-Clause License", "New BSD License"),
    "MPL-2.0": ("Mozilla Public License, Version 2.0", "Mozilla Public License 2.0"),
    "CC0-1.0": ("CC0 1.0", "CC0 1.0 Universal"),
} | {
    f"{short}-{version}.0": (f"{full}, version {version}", f"{full} v{version}", f"{short} v{version}")
    for short, full, versions in (("GPL", "GNU General Public License", (2, 3)), ("AGPL", "GNU Affero General Public License", (3,)),
                                  ("LGPL", "GNU Lesser General Public License", (3,)))
    for version in versions
} | {
    f"CC-{terms}-{version}": (f"CC {terms} {version}", f"Creative Commons {terms} {version}")
    for terms in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND") for version in ("3.0", "4.0")
}
NOTICES = ("Licensed under {}", "Released under {}", "Distributed under {}", "This work is licensed under {}", "This software is released under {}", "{}")

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""
_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.
{}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_NO_ENDORSEMENT = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.
"""
_UNLICENSE = """This is free and unencumbered software released into the public domain.

Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means.

In jurisdictions that recognize copyright laws, the author or authors of this software dedicate any and all copyright interest in the software to the public domain. We make this dedication for the benefit of the public at large and to the detriment of our heirs and successors. We intend this dedication to be an overt act of relinquishment in perpetuity of all present and future rights to this software under copyright law.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_ZLIB = """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software.

Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:

1. The origin of this software must not be misrepresented; you must not claim that you wrote the original software. If you use this software in a product, an acknowledgment in the product documentation would be appreciated but is not required.

2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original software.

3. This notice may not be removed or altered from any source distribution."""
WHOLE = {"MIT": _MIT, "Unlicense": _UNLICENSE, "Zlib": _ZLIB, "ISC": _ISC, "BSD-2-Clause": _BSD.format(""), "BSD-3-Clause": _BSD.format(_NO_ENDORSEMENT)}

#: Digests of long licences in canonical form (see `license_scan.digest`): the full text and, where it has
#: an appendix on how to apply it, the text up to "END OF TERMS AND CONDITIONS". Not known in full yet:
#: AGPL-3.0, CC-BY-4.0 and the Creative Commons licences with NC or ND.
DIGESTS: dict[str, tuple[str, ...]] = {
    "Apache-2.0": ("04ce55c2cb534b3f0006476c612b78c908d10b677a6fa6327c0c7d6d8dca9fd5", "6ea835ff4c949a8adc013435c20577f7d88334bcd0fea00d80f6f127c0de0e8c"),
    "CC-BY-3.0": ("0c73effb4f22dad4bb5cc45b3dc3c8a41e1a8564589f654f70863f20c32adade",),
    "CC-BY-SA-3.0": ("54a7faa13c09dc2e4b6ca35121f785600c4551583ec678ffde5349bc73078d6a",),
    "CC-BY-SA-4.0": ("9b427556aa2564c46ec89e700a1934329f1881f0f52896c3a3a0c4cc6a5cfa9c",),
    "CC0-1.0": ("96bdc7f63190fb4bd1ae584b890300ed7517d858b34c945642a3b9b2f1612a5f",),
    "GPL-2.0": ("e1270b653c300290e7c039142bccb8776f9b5d14e8a05bc4e87dc7d1614a3b34", "efe73660e5476cf0368fc0fc143f624ff9d1b73c4484b14a9969dd20c5786821"),
    "GPL-3.0": ("5e0cf86ba04cc8203aeff12d6c2810ec7f910fcfa1f5115a9d2315547f0dfdf2", "e796f2874623ae46c50ab5d52befac643f6a613e4d4ac26ee7fbdccdbfaf285e"),
    "LGPL-3.0": ("aae2b222477171fb64e298e7965e768a9a6f85320646b266c94399ac029d42be",),
    "MPL-2.0": ("6fedd8db6adb0e102fc0f69b9e1501d2edaf25940e34910831cab46f9f5d4e4d",),
}


def known_texts() -> list[tuple[str, str]]:
    """Licence id and text of every notice and whole licence, the latter also under its title."""
    notices = [(license_id, notice.format(f"{article}{name}")) for license_id, names in NAMES.items() for name in names
               for notice in NOTICES for article in ("", "the ")]
    unlicense = f"{_UNLICENSE}\n\nFor more information, please refer to <https://unlicense.org>"
    return notices + [("Unlicense", unlicense)] + [(k, text) for k, body in WHOLE.items() for text in (body, f"{NAMES[k][0]}\n\n{body}")]
