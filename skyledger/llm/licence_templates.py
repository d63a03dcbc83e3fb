"""Reference texts and notices for common licences, keyed by SPDX identifier."""

PROPRIETARY = "LicenseRef-Proprietary"

_GNU_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the GNU {name} as published by the Free Software Foundation, either version {version} of the "
    "License, or (at your option) any later version. This program is distributed in the hope that "
    "it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
    "MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more details."
)
_BSD_TERMS = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: Redistributions of source code "
    "must retain the above copyright notice, this list of conditions and the following "
    "disclaimer. Redistributions in binary form must reproduce the above copyright notice, this "
    "list of conditions and the following disclaimer in the documentation and/or other materials "
    "provided with the distribution. {third_clause} THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT "
    "HOLDERS AND CONTRIBUTORS AS IS AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT "
    "LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE "
    "ARE DISCLAIMED."
)
_BSD_THIRD_CLAUSE = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to "
    "endorse or promote products derived from this software without specific prior written "
    "permission."
)


def _named_licence_notices(*names: str) -> list[str]:
    return [
        f"{verb} under the {name}"
        for name in names
        for verb in ("Licensed", "Released")
    ]


def _gnu_notices(name: str, version: str) -> list[str]:
    title = f"GNU {name}, version {version}"
    return [
        title,
        f"This work is licensed under the {title}",
        _GNU_NOTICE.format(name=name, version=version),
    ]


def _creative_commons_notices(code: str, name: str) -> list[str]:
    return [
        f"Licensed under CC {code} 4.0",
        f"This work is licensed under a Creative Commons {name} 4.0 International License",
    ]


_LICENCE_TEXTS = {
    "AGPL-3.0": _gnu_notices("Affero General Public License", "3"),
    "Apache-2.0": [
        *_named_licence_notices("Apache License, Version 2.0"),
        "Apache License Version 2.0, January 2004",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file "
        "except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to "
        "in writing, software distributed under the License is distributed on an AS IS BASIS, "
        "WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License "
        "for the specific language governing permissions and limitations under the License.",
    ],
    "BSD-2-Clause": [
        *_named_licence_notices("BSD 2-Clause License"),
        _BSD_TERMS.format(third_clause=""),
    ],
    "BSD-3-Clause": [
        *_named_licence_notices("BSD 3-Clause License"),
        _BSD_TERMS.format(third_clause=_BSD_THIRD_CLAUSE),
    ],
    "CC-BY-4.0": _creative_commons_notices("BY", "Attribution"),
    "CC-BY-NC-4.0": _creative_commons_notices("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-NC-ND-4.0": _creative_commons_notices(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
    ),
    "CC-BY-NC-SA-4.0": _creative_commons_notices(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
    ),
    "CC-BY-ND-4.0": _creative_commons_notices("BY-ND", "Attribution-NoDerivatives"),
    "CC-BY-SA-4.0": _creative_commons_notices("BY-SA", "Attribution-ShareAlike"),
    "CC0-1.0": ["Dedicated to the public domain under CC0 1.0 Universal"],
    "GPL-2.0": _gnu_notices("General Public License", "2"),
    "GPL-3.0": _gnu_notices("General Public License", "3"),
    "ISC": [
        *_named_licence_notices("ISC License"),
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies. THE SOFTWARE IS PROVIDED AS IS AND THE AUTHOR "
        "DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF "
        "MERCHANTABILITY AND FITNESS.",
    ],
    "LGPL-2.1": _gnu_notices("Lesser General Public License", "2.1"),
    "LGPL-3.0": _gnu_notices("Lesser General Public License", "3"),
    "MIT": [
        *_named_licence_notices("MIT License"),
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files (the Software), to deal in the Software "
        "without restriction, including without limitation the rights to use, copy, modify, "
        "merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions: The above copyright notice and this permission notice shall be included in "
        "all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED AS IS, "
        "WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE "
        "WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.",
    ],
    "MPL-2.0": [
        "Mozilla Public License Version 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file, You can obtain one at "
        "https://mozilla.org/MPL/2.0/.",
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain."
    ],
}

LICENCE_TEMPLATES = {
    **{
        name: [*texts, f"SPDX-License-Identifier: {name}"]
        for name, texts in _LICENCE_TEXTS.items()
    },
    PROPRIETARY: ["All rights reserved", "Copyright (c). All rights reserved"],
}
