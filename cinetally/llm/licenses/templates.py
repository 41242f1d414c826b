"""Text templates used for license detection."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A wording of two words or more that stands for the licence ``label``.

    A match must have the share ``identity`` of its words, and among them all of ``required``.
    At an identity of 1 the words must stand consecutively. ``base`` matches are also counted apart.
    No ``excluded`` word may stand within a match, which keeps nearly equal wordings apart.
    """

    label: str
    text: str
    identity: float = 1.0
    required: str = ""
    base: bool = False
    excluded: str = ""


BASE_NAME_TEMPLATES = (
    LicenseTemplate("mit", "MIT License", base=True),
    LicenseTemplate("apache", "Apache License", base=True),
    LicenseTemplate("gpl", "General Public License", base=True),
)

# Names and SPDX tags of common licenses.
NAME_TEMPLATES = (
    LicenseTemplate("agpl", "Affero General Public License"),
    LicenseTemplate("agpl", "SPDX-License-Identifier: AGPL"),
    LicenseTemplate("all-rights-reserved", "All rights reserved"),
    LicenseTemplate("apache", "SPDX-License-Identifier: Apache"),
    LicenseTemplate("bsd", "BSD License"),
    LicenseTemplate("bsd", "BSD 2-Clause"),
    LicenseTemplate("bsd", "BSD 3-Clause"),
    LicenseTemplate("cc-by", "CC BY 3.0"),
    LicenseTemplate("cc-by", "CC BY 4.0"),
    LicenseTemplate("cc-by", "Creative Commons Attribution 3.0"),
    LicenseTemplate("cc-by", "Creative Commons Attribution 4.0"),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
    LicenseTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenseTemplate("cc-by-nd", "CC BY-ND"),
    LicenseTemplate("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    LicenseTemplate("cc0", "CC0 1.0"),
    LicenseTemplate("epl", "Eclipse Public License"),
    LicenseTemplate("gfdl", "GNU Free Documentation License"),
    LicenseTemplate("gpl", "GNU GPL"),
    LicenseTemplate("gpl", "SPDX-License-Identifier: GPL"),
    LicenseTemplate("isc", "ISC License"),
    LicenseTemplate("lgpl", "Lesser General Public License"),
    LicenseTemplate("lgpl", "SPDX-License-Identifier: LGPL"),
    LicenseTemplate("mit", "SPDX-License-Identifier: MIT"),
    LicenseTemplate("mpl", "Mozilla Public License"),
    LicenseTemplate("mpl", "SPDX-License-Identifier: MPL"),
)

# Opening sentences of standard notices, which are often slightly reworded.
NOTICE_TEMPLATES = (
    LicenseTemplate(
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file'
        " except in compliance with the License. You may obtain a copy of the License at",
        identity=0.8,
        required="apache",
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
        identity=0.8,
    ),
    LicenseTemplate(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of"
        " the GNU General Public License as published by the Free Software Foundation",
        identity=0.8,
        required="gnu",
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted",
        identity=0.8,
    ),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction",
        identity=0.8,
    ),
    LicenseTemplate(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a"
        " copy of the MPL was not distributed with this file",
        identity=0.8,
        required="mozilla",
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        identity=0.8,
        required="unencumbered",
    ),
    LicenseTemplate(
        "zlib",
        "Permission is granted to anyone to use this software for any purpose, including commercial"
        " applications, and to alter it and redistribute it freely",
        identity=0.8,
    ),
)

# The MIT license and the Unlicense share this paragraph and differ only in who is not liable. The
# Unlicense lists only the authors; MIT adds the copyright holders, or replaces both with a name.
_WARRANTY_DISCLAIMER = (
    'The software is provided "as is", without warranty of any kind, express or implied,'
    " including but not limited to the warranties of merchantability, fitness for a particular"
    " purpose and noninfringement. In no event shall the {} be liable for any claim, damages or"
    " other liability, whether in an action of contract, tort or otherwise, arising from, out of"
    " or in connection with the software or the use or other dealings in the software"
)

# Body paragraphs of the notices. Conditions and disclaimers are often quoted on their own.
PARAGRAPH_TEMPLATES = (
    LicenseTemplate(
        "apache",
        "Unless required by applicable law or agreed to in writing, software distributed under"
        ' the License is distributed on an "as is" basis, without warranties or conditions of any'
        " kind, either express or implied. See the License for the specific language governing"
        " permissions and limitations under the License",
        identity=0.8,
    ),
    LicenseTemplate(
        "bsd",
        "Redistributions of source code must retain the above copyright notice, this list of"
        " conditions and the following disclaimer",
        identity=0.8,
    ),
    LicenseTemplate(
        "bsd",
        "Redistributions in binary form must reproduce the above copyright notice, this list of"
        " conditions and the following disclaimer in the documentation and/or other materials"
        " provided with the distribution",
        identity=0.8,
    ),
    LicenseTemplate(
        "bsd",
        "All advertising materials mentioning features or use of this software must display the"
        " following acknowledgement",
        identity=0.8,
    ),
    LicenseTemplate(
        "bsd",
        "nor the names of its contributors may be used to endorse or promote products derived"
        " from this software without specific prior written permission",
        identity=0.8,
    ),
    LicenseTemplate(
        "bsd",
        'This software is provided by the copyright holders and contributors "as is" and any'
        " express or implied warranties, including, but not limited to, the implied warranties of"
        " merchantability and fitness for a particular purpose are disclaimed. In no event shall"
        " the copyright holder or contributors be liable for any direct, indirect, incidental,"
        " special, exemplary, or consequential damages (including, but not limited to, procurement"
        " of substitute goods or services; loss of use, data, or profits; or business"
        " interruption) however caused and on any theory of liability, whether in contract, strict"
        " liability, or tort (including negligence or otherwise) arising in any way out of the use"
        " of this software, even if advised of the possibility of such damage",
        identity=0.8,
    ),
    LicenseTemplate(
        "gpl",
        "This program is distributed in the hope that it will be useful, but without any"
        " warranty; without even the implied warranty of merchantability or fitness for a"
        " particular purpose",
        identity=0.8,
    ),
    LicenseTemplate(
        "isc",
        "provided that the above copyright notice and this permission notice appear in all copies",
        identity=0.8,
        required="appear",
    ),
    LicenseTemplate(
        "isc",
        'The software is provided "as is" and the author disclaims all warranties with regard to'
        " this software including all implied warranties of merchantability and fitness. In no"
        " event shall the author be liable for any special, direct, indirect, or consequential"
        " damages or any damages whatsoever resulting from loss of use, data or profits, whether"
        " in an action of contract, negligence or other tortious action, arising out of or in"
        " connection with the use or performance of this software",
        identity=0.8,
    ),
    LicenseTemplate(
        "mit",
        "including without limitation the rights to use, copy, modify, merge, publish,"
        " distribute, sublicense, and/or sell copies of the Software, and to permit persons to"
        " whom the Software is furnished to do so, subject to the following conditions",
        identity=0.8,
    ),
    LicenseTemplate(
        "mit",
        "The above copyright notice and this permission notice shall be included in all copies or"
        " substantial portions of the Software",
        identity=0.8,
    ),
    LicenseTemplate(
        "mit",
        _WARRANTY_DISCLAIMER.format("authors or copyright holders"),
        identity=0.8,
        required="copyright",
    ),
    LicenseTemplate(
        "mit",
        _WARRANTY_DISCLAIMER.format(""),
        identity=0.8,
        excluded="authors copyright",
    ),
    LicenseTemplate(
        "unlicense",
        "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this"
        " software, either in source code form or as a compiled binary, for any purpose,"
        " commercial or non-commercial, and by any means",
        identity=0.8,
    ),
    LicenseTemplate(
        "unlicense",
        "In jurisdictions that recognize copyright laws, the author or authors of this software"
        " dedicate any and all copyright interest in the software to the public domain. We make"
        " this dedication for the benefit of the public at large and to the detriment of our heirs"
        " and successors. We intend this dedication to be an overt act of relinquishment in"
        " perpetuity of all present and future rights to this software under copyright law",
        identity=0.8,
    ),
    LicenseTemplate(
        "unlicense",
        _WARRANTY_DISCLAIMER.format("authors"),
        identity=0.8,
        required="authors",
        excluded="copyright",
    ),
    LicenseTemplate(
        "zlib",
        "This software is provided 'as-is', without any express or implied warranty. In no event"
        " will the authors be held liable for any damages arising from the use of this software",
        identity=0.8,
    ),
    LicenseTemplate(
        "zlib",
        "The origin of this software must not be misrepresented; you must not claim that you"
        " wrote the original software. If you use this software in a product, an acknowledgment in"
        " the product documentation would be appreciated but is not required",
        identity=0.8,
    ),
    LicenseTemplate(
        "zlib",
        "Altered source versions must be plainly marked as such, and must not be misrepresented"
        " as being the original software",
        identity=0.8,
    ),
    LicenseTemplate(
        "zlib",
        "This notice may not be removed or altered from any source distribution",
        identity=0.8,
        required="source distribution",
    ),
)

TEMPLATES = (
    *BASE_NAME_TEMPLATES,
    *NAME_TEMPLATES,
    *NOTICE_TEMPLATES,
    *PARAGRAPH_TEMPLATES,
)
