"""Text and notice templates for common public licences, keyed by SPDX identifier."""

_BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""

_BSD_NO_ENDORSEMENT = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""

_BSD_DISCLAIMER = """
This software is provided by the copyright holders and contributors "as is" and any express or implied warranties,
including, but not limited to, the implied warranties of merchantability and fitness for a particular purpose are
disclaimed. In no event shall the copyright holder or contributors be liable for any direct, indirect, incidental,
special, exemplary, or consequential damages (including, but not limited to, procurement of substitute goods or
services; loss of use, data, or profits; or business interruption) however caused and on any theory of liability,
whether in contract, strict liability, or tort (including negligence or otherwise) arising in any way out of the use
of this software, even if advised of the possibility of such damage.
"""

_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
The Software is provided "as is", without warranty of any kind, express or implied, including but not limited to the
warranties of merchantability, fitness for a particular purpose and noninfringement. In no event shall the authors or
copyright holders be liable for any claim, damages or other liability, whether in an action of contract, tort or
otherwise, arising from, out of or in connection with the Software or the use or other dealings in the Software.
"""

_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.
"""

_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on
an "as is" basis, without warranties or conditions of any kind, either express or implied. See the License for the
specific language governing permissions and limitations under the License.
"""

_MPL_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""

_GNU_LICENSES = {
    "GPL-2.0": ("General Public License", "2"),
    "GPL-3.0": ("General Public License", "3"),
    "LGPL-2.1": ("Lesser General Public License", "2.1"),
    "LGPL-3.0": ("Lesser General Public License", "3"),
    "AGPL-3.0": ("Affero General Public License", "3"),
}

_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def _gnu_notices(name: str, version: str) -> list[str]:
    return [
        f"This work is licensed under the GNU {name}, version {version}.",
        f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} "
        f"as published by the Free Software Foundation, either version {version} of the License, or (at your option) "
        "any later version.",
    ]


def _creative_commons_notices(code: str, terms: str) -> list[str]:
    return [
        f"Licensed under CC {code} 4.0.",
        f"This work is licensed under a Creative Commons {terms} 4.0 International License.",
    ]


def _short_notices(name: str) -> list[str]:
    return [
        f"{verb} under the {name}." for verb in ("Licensed", "Released", "Distributed")
    ]


LICENSE_TEMPLATES: dict[str, list[str]] = {
    "MIT": [_MIT, *_short_notices("MIT License")],
    "ISC": [_ISC, *_short_notices("ISC License")],
    "BSD-2-Clause": [
        _BSD_CONDITIONS + _BSD_DISCLAIMER,
        *_short_notices("BSD 2-Clause License"),
    ],
    "BSD-3-Clause": [
        _BSD_CONDITIONS + _BSD_NO_ENDORSEMENT + _BSD_DISCLAIMER,
        *_short_notices("BSD 3-Clause License"),
    ],
    "Apache-2.0": [_APACHE_HEADER, *_short_notices("Apache License, Version 2.0")],
    "MPL-2.0": [_MPL_HEADER, *_short_notices("Mozilla Public License, Version 2.0")],
    **{
        identifier: _gnu_notices(*name_and_version)
        for identifier, name_and_version in _GNU_LICENSES.items()
    },
    **{
        f"CC-{code}-4.0": _creative_commons_notices(code, terms)
        for code, terms in _CREATIVE_COMMONS_TERMS.items()
    },
    "CC0-1.0": ["CC0 1.0 Universal Public Domain Dedication"],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain."
    ],
    "LicenseRef-All-Rights-Reserved": ["All rights reserved."],
}
