"""Templates for matching public license texts and their standard notices.

Matching ignores case and punctuation. In the markup, ``[words]`` is optional, ``(some|other words)``
lists alternatives, and ``<holder:8>`` is a wildcard for one to eight words. Groups can be nested. All other
words are required.
"""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    label: str
    kind: str
    markup: str


# Phrases that indicate a license family without identifying a specific license.
LICENSE_MENTIONS = {
    "cc-by": "CC BY",
    "gpl": "General Public License",
    "reserved": "All rights reserved",
}

# License names as they appear in prose, keyed by SPDX identifier.
LICENSE_NAMES = {
    "apache-2.0": "Apache [Software] [License] ([Version] 2.0|v2.0)",
    "mit": "(MIT|Expat) (License|Licence)",
    "isc": "ISC (License|Licence)",
    "bsd-2-clause": "(BSD 2-Clause|2-Clause BSD|Simplified BSD) [License]",
    "bsd-3-clause": "(BSD 3-Clause|3-Clause BSD|New BSD|Modified BSD) [License]",
    "gpl-2.0": "[GNU] ((General Public License|GPL) (version 2|v2|2.0)|GPLv2)",
    "gpl-3.0": "[GNU] ((General Public License|GPL) (version 3|v3|3.0)|GPLv3)",
    "lgpl-2.1": "[GNU] (Lesser General Public License|LGPL) ([version] 2.1|v2.1)",
    "lgpl-3.0": "[GNU] ((Lesser General Public License|LGPL) (version 3|v3|3.0)|LGPLv3)",
    "agpl-3.0": "[GNU] ((Affero General Public License|AGPL) (version 3|v3|3.0)|AGPLv3)",
    "mpl-2.0": "(Mozilla Public License|MPL) ([version|v.] 2.0|v2.0)",
    "cc0-1.0": "(CC0|Creative Commons Zero) [1.0] [Universal]",
}

# Conditions that a Creative Commons license can impose in addition to attribution.
CREATIVE_COMMONS_CONDITIONS = {
    "nc": "(NC|NonCommercial|Non-Commercial)",
    "sa": "(SA|ShareAlike|Share-Alike)",
    "nd": "(ND|NoDerivatives|NoDerivs|No Derivatives)",
}
LICENSE_NAMES |= {
    "-".join(["cc-by", *conditions, version]): " ".join(
        [
            "(CC BY|Creative Commons Attribution)",
            *map(CREATIVE_COMMONS_CONDITIONS.get, conditions),
            "[License]",
            version,
        ]
    )
    for conditions in ((), ("sa",), ("nd",), ("nc",), ("nc", "sa"), ("nc", "nd"))
    for version in ("3.0", "4.0")
}

GRANT_PHRASE = "(licensed|licenced|released|distributed|published|available|provided) under [the terms of] [the|a|an]"

GNU_HEADER = """
    you can redistribute it and/or modify it under the terms of the GNU {kind} General Public License as
    published by the Free Software Foundation, [either] version {version} [of the License]
    [or, at your option, any later version]
"""

BSD_TEXT = """
    Redistribution and use in source and binary forms, with or without modification, are permitted provided
    that the following conditions are met:
    [<bullet:1>] Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer.
    [<bullet:1>] Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided with the
    distribution. {third_clause}
    THIS SOFTWARE IS PROVIDED [BY <holder:12>] "AS IS" AND ANY (EXPRESS|EXPRESSED) OR IMPLIED WARRANTIES,
    INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR
    PURPOSE ARE DISCLAIMED.
"""

NO_ENDORSEMENT_CLAUSE = """
    [<bullet:1>] Neither the name of <holder:12> nor the names of (its|their) contributors may be used to
    endorse or promote products derived from this software without specific prior written permission.
"""

# The grant clause of each license, or its standard file header.
LICENSE_TEXTS = {
    "mit": """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files, the "Software", to deal in the Software without restriction,
        including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense,
        and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so,
        subject to the following conditions: The above copyright notice and this permission notice
        [including the next paragraph] shall be included in all copies or substantial portions of the Software.
    """,
    "isc": """
        Permission to use, copy, modify, and [or] distribute this software for any purpose with or without fee
        is hereby granted, provided that the above copyright notice and this permission notice appear in all
        copies. [THE SOFTWARE IS PROVIDED "AS IS" AND <holder:12> (DISCLAIMS|DISCLAIM) ALL WARRANTIES]
    """,
    "bsd-2-clause": BSD_TEXT.format(third_clause=""),
    "bsd-3-clause": BSD_TEXT.format(third_clause=NO_ENDORSEMENT_CLAUSE),
    "apache-2.0": """
        under the Apache License, Version 2.0, the "License"; you may not use <work:4> except in compliance
        with the License. [You may obtain a copy of the License at]
    """,
    "gpl-2.0": GNU_HEADER.format(kind="", version="2"),
    "gpl-3.0": GNU_HEADER.format(kind="", version="3"),
    "lgpl-2.1": GNU_HEADER.format(kind="Lesser", version="2.1"),
    "lgpl-3.0": GNU_HEADER.format(kind="Lesser", version="3"),
    "agpl-3.0": GNU_HEADER.format(kind="Affero", version="3"),
    "mpl-2.0": "Source Code Form is subject to the terms of the Mozilla Public License, (v.|version) 2.0",
    "unlicense": "free and unencumbered software released into the public domain",
}

TEMPLATES = (
    *(
        LicenseTemplate(label, "mention", phrase)
        for label, phrase in LICENSE_MENTIONS.items()
    ),
    *(
        LicenseTemplate(label, "notice", f"{GRANT_PHRASE} {name}")
        for label, name in LICENSE_NAMES.items()
    ),
    *(
        LicenseTemplate(label, "identifier", f"SPDX-License-Identifier: {label}")
        for label in LICENSE_NAMES | LICENSE_TEXTS
    ),
    *(LicenseTemplate(label, "text", text) for label, text in LICENSE_TEXTS.items()),
)
