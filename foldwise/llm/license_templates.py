"""Text templates for detecting common licenses, keyed by SPDX identifier.

Each license has its common one-line notices, its standard file header if any, and its opening or full text.
Pass a larger template collection to :func:`foldwise.llm.licenses.scan_licenses` to detect more licenses.
"""

from __future__ import annotations

_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met: Redistributions of source code must retain the above copyright notice, this "
    "list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above "
    "copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
    "materials provided with the distribution."
)
_BSD_ENDORSEMENT = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission."
)
_BSD_DISCLAIMER = (
    'This software is provided by the copyright holders and contributors "as is" and any express or implied '
    "warranties, including, but not limited to, the implied warranties of merchantability and fitness for a "
    "particular purpose are disclaimed."
)
_MIT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
    "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
    "to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above "
    "copyright notice and this permission notice shall be included in all copies or substantial portions of the "
    'Software. The Software is provided "as is", without warranty of any kind, express or implied.'
)
_ISC = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
    "granted, provided that the above copyright notice and this permission notice appear in all copies."
)
_APACHE_TITLE = (
    "Apache License, Version 2.0, January 2004, http://www.apache.org/licenses/"
)
_APACHE_HEADER = (
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
    "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless "
    "required by applicable law or agreed to in writing, software distributed under the License is distributed on an "
    '"as is" basis, without warranties or conditions of any kind, either express or implied. See the License for the '
    "specific language governing permissions and limitations under the License."
)
_APACHE_FOUNDATION_HEADER = (
    "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements. See the NOTICE "
    "file distributed with this work for additional information regarding copyright ownership. The ASF licenses this "
    'file to you under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
    "compliance with the License."
)
_MOZILLA_HEADER = (
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
    "not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."
)
_UNLICENSE = "This is free and unencumbered software released into the public domain."


def _build_notices(*titles: str) -> tuple[str, ...]:
    formats = (
        "{}",
        "Licensed under {}.",
        "Released under {}.",
        "This work is licensed under {}.",
    )
    return tuple(
        fmt.format(title).removeprefix("the ") for title in titles for fmt in formats
    )


def _gnu_templates(name: str, version: str, date: str) -> tuple[str, ...]:
    title = f"GNU {name} Public License, version {version}"
    header = (
        "This program is free software: you can redistribute it and/or modify it under the terms of the "
        f"GNU {name} Public License as published by the Free Software Foundation, either version {version} of the "
        "License, or (at your option) any later version."
    )
    return (*_build_notices(f"the {title}"), f"{title}, {date}", header)


def _creative_commons_templates(code: str, terms: str) -> dict[str, tuple[str, ...]]:
    return {
        f"CC-{code}-{version}": _build_notices(
            f"CC {code} {version}",
            f"a Creative Commons {terms} {version} {scope} License",
        )
        for version, scope in (("3.0", "Unported"), ("4.0", "International"))
    }


TEMPLATES: dict[str, tuple[str, ...]] = {
    "AGPL-3.0": _gnu_templates("Affero General", "3", "19 November 2007"),
    "Apache-2.0": (
        *_build_notices("the Apache License, Version 2.0"),
        _APACHE_TITLE,
        _APACHE_FOUNDATION_HEADER,
        _APACHE_HEADER,
    ),
    "BSD-2-Clause": (
        *_build_notices("the BSD 2-Clause License"),
        f"{_BSD_CONDITIONS} {_BSD_DISCLAIMER}",
    ),
    "BSD-3-Clause": (
        *_build_notices("the BSD 3-Clause License"),
        f"{_BSD_CONDITIONS} {_BSD_ENDORSEMENT} {_BSD_DISCLAIMER}",
    ),
    "BSL-1.0": _build_notices("the Boost Software License, Version 1.0"),
    **_creative_commons_templates("BY", "Attribution"),
    **_creative_commons_templates("BY-NC", "Attribution-NonCommercial"),
    **_creative_commons_templates(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
    ),
    **_creative_commons_templates("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    **_creative_commons_templates("BY-ND", "Attribution-NoDerivatives"),
    **_creative_commons_templates("BY-SA", "Attribution-ShareAlike"),
    "CC0-1.0": _build_notices(
        "CC0 1.0 Universal", "the Creative Commons CC0 Public Domain Dedication"
    ),
    "EPL-2.0": _build_notices("the Eclipse Public License, v. 2.0"),
    "GFDL-1.2": _build_notices("the GNU Free Documentation License, Version 1.2"),
    "GFDL-1.3": _build_notices("the GNU Free Documentation License, Version 1.3"),
    "GPL-1.0": _gnu_templates("General", "1", "February 1989"),
    "GPL-2.0": _gnu_templates("General", "2", "June 1991"),
    "GPL-3.0": _gnu_templates("General", "3", "29 June 2007"),
    "ISC": (*_build_notices("the ISC License"), _ISC),
    "LGPL-2.0": _gnu_templates("Library General", "2", "June 1991"),
    "LGPL-2.1": _gnu_templates("Lesser General", "2.1", "February 1999"),
    "LGPL-3.0": _gnu_templates("Lesser General", "3", "29 June 2007"),
    "LicenseRef-All-Rights-Reserved": (
        "Alle Rechte vorbehalten.",
        "Tous droits réservés.",
        "Todos los derechos reservados.",
        "All rights reserved.",
        "Copyright (c). All rights reserved.",
    ),
    "MIT": (*_build_notices("the MIT License"), _MIT),
    "MPL-1.1": _build_notices("the Mozilla Public License, Version 1.1"),
    "MPL-2.0": (
        *_build_notices("the Mozilla Public License, Version 2.0"),
        _MOZILLA_HEADER,
    ),
    "Unlicense": (*_build_notices("the Unlicense"), _UNLICENSE),
}

# Many licensed files also say "all rights reserved", so this applies only when no other license matches.
FALLBACK_LICENSE = "LicenseRef-All-Rights-Reserved"

# Substrings that flag a sentence as license-related. Sentences without one are not evaluated on their own.
CUES = (
    "academic",
    "agreement",
    "attribution",
    "be sold",
    "cc by",
    "cc-by",
    "cc0 ",
    "commercial",
    "commons",
    "confidential",
    "consent",
    "copyright",
    "customers",
    "derechos",
    "disclos",
    "distribut",
    "droits",
    "employees",
    "engineer",
    "eula",
    "forbidden",
    "free software",
    "gpl",
    "licenc",
    "licens",
    "may not",
    " nda",
    "not permitted",
    "outside",
    "permission",
    "personal",
    "prohibited",
    "proprietary",
    "public domain",
    "purposes",
    "released under",
    "resale",
    "rights reserved",
    "sell",
    "subscri",
    "terms of",
    "trade secret",
    "train",
    "use only",
    "vorbehalten",
    "warrant",
)

# The patterns below apply to lowercased sentences. A space matches any sequence of non-word characters.

# Matches the start of a license grant, up to the license name.
GRANT_PATTERN = r"(?:licen[cs]ed|released|distributed|published|provided|available) under (?:the terms of )?"

# Patterns for sentences that declare a license, whether or not it has a template.
STATEMENT_PATTERNS = (
    r"(?:licen[cs]ed|released) under",
    rf"{GRANT_PATTERN}.{{0,120}}?(?:licen[cs]e|gpl)",
    r"(?:governed by|covered by|subject to|under the terms of) .{0,120}?licen[cs]e",
    r"(?:governed by|subject to) (?:\w+ ){0,5}(?:(?:end user|subscription) agreement|eula\b|terms of (?:service|use))",
    r"(?:public|source|software|commercial) licen[cs]e",
    r"(?m:^)[^\w\n]*+(?:licen[cs]e[:=]|(?<=@)licen[cs]e) \w",
    r"is free software",
    r"permission (?:is (?:hereby )?granted|to use copy)",
    r"redistribution and use",
    r"creative commons|cc by\b|attribution (?:sharealike|noncommercial|noderiv)",
)

# Patterns for license statements that only refer to terms defined elsewhere.
REFERENCE_PATTERNS = (
    r"(?:found|specified|included) in the (?:licen[cs]e|copying) file",
    r"licen[cs]e see",
    r"same (?:terms|licen[cs]e)",
    r"following (?:terms|licen[cs]e)",
    r"commons legal code",
)

# Regex fragments used to build the restriction patterns: the work, action, purpose and authorized users.
_WORK = r"(?:this|these) (?:source )?(?:software|code|files?|works?|programs?|library|documents?|datasets?|materials?)"
_RESTRICTED_VERB = (
    r"(?:(?:re)?sell|rent|lease|publish|disclose|decompile|reverse engineer)"
)
_RESTRICTED_ACTION = (
    r"(?:(?:re)?distribution|reproduction|resale|reverse engineering|commercial use)"
)
_PURPOSE = r"(?:non\W?commercial|personal|evaluation|research|academic|educational)"
_AUTHORIZED_USERS = r"(?:customers|employees|subscribers|licensees)"
_PROHIBITION = r"(?:(?:may|must|shall) not|not to) be (?:\w+ ){0,3}"
_PERMISSION = r"(?:written (?:consent|permission|agreement)|(?:paid|commercial) (?:subscription|licen[cs]e))"

# Patterns for text that denies a license or restricts rights that a quoted license would otherwise grant.
RESTRICTION_PATTERNS = (
    rf"(?:not|no longer|never|\w+n t) (?:\w+ ){{0,2}}(?:{GRANT_PATTERN}|(?:covered by|under) the \w+ licen[cs]e)",
    r"(?:not|no longer) (?:\w+ )?licen[cs]ed\b(?! at| to)",
    r"licen[cs]e does not apply to this",
    r"no licen[cs]e is granted\b(?! by)",
    r"proprietary (?:and )?confidential|confidential (?:and )?proprietary|strictly confidential",
    r"(?:this|these) (?:\w+ ){1,3}(?:is|are|contains?) (?:proprietary|confidential)",
    r"(?:confidential|proprietary) (?:property|information) of|trade secrets? of",
    r"unauthori[sz]ed (?:\w+ ){1,16}prohibited",
    r"(?:(?:re)?distribution|copying|reproduction) (?:\w+ ){0,5}(?:is|are) (?:not permitted|(?:strictly )?prohibited)",
    r"may not be (?:\w+ ){0,4}(?:copied|reproduced|(?:re)?distributed|disclosed)",
    r"may not (?:use|copy|(?:re)?distribute) (?:\w+ ){0,12}without (?:\w+ ){0,4}(?:agreement|permission|consent)",
    r"do not (?:copy or )?(?:(?:re)?distribute|share|disclose)(?=\W*+\z| this| without)",
    rf"(?:internal|{_PURPOSE}) (?:use|purposes) only|(?:only|solely|free) for {_PURPOSE} (?:use|purposes)",
    rf"not for {_RESTRICTED_ACTION}|{_RESTRICTED_ACTION} (?:\w+ ){{0,5}}(?:is|are) (?:strictly )?(?:forbidden|prohibited|not permitted)",
    rf"(?:use|usage|copying|{_RESTRICTED_ACTION}) (?:\w+ ){{0,5}}requires? (?:\w+ ){{0,3}}{_PERMISSION}",
    rf"(?:may|must|shall) not (?:\w+ ){{0,4}}{_RESTRICTED_VERB} (?:\w+ ){{0,6}}{_WORK}\b(?! except)",
    rf"{_PROHIBITION}(?:sold\b(?! by itself)|reverse engineered|outside (?:of )?the (?:company|organi[sz]ation))",
    rf"{_PROHIBITION}used (?:to train|for training) (?:\w+ ){{0,2}}(?:ai\b|machine learning|language models)",
    rf"(?:only be used|used? (?:only|solely)|(?:only|solely) for use) by (?:\w+ ){{0,4}}{_AUTHORIZED_USERS}",
    r"(?:provided under|shared under|subject to|covered by) (?:\w+ ){0,2}(?:nda\b|non\W?disclosure)",
    r"commons clause",
)
