"""License notice templates, keyed by SPDX identifier, and word lists for the license scanner."""

PROPRIETARY_LICENSE_ID = "LicenseRef-All-Rights-Reserved"

# Names used for each license in one-line notices.
LICENSE_NAMES = {
    "AGPL-3.0": [
        "the GNU Affero General Public License, version 3",
        "the AGPL version 3",
    ],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache 2.0 License"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "CC-BY-4.0": [
        "CC BY 4.0",
        "a Creative Commons Attribution 4.0 International License",
    ],
    "CC-BY-NC-4.0": [
        "CC BY-NC 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
    ],
    "CC-BY-NC-ND-4.0": ["CC BY-NC-ND 4.0"],
    "CC-BY-NC-SA-4.0": ["CC BY-NC-SA 4.0"],
    "CC-BY-ND-4.0": ["CC BY-ND 4.0"],
    "CC-BY-SA-3.0": ["CC BY-SA 3.0"],
    "CC-BY-SA-4.0": [
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ],
    "CC0-1.0": ["CC0 1.0"],
    "EPL-2.0": ["the Eclipse Public License 2.0"],
    "GPL-2.0": ["the GNU General Public License, version 2", "the GPL version 2"],
    "GPL-3.0": ["the GNU General Public License, version 3", "the GPL version 3"],
    "ISC": ["the ISC License"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": [
        "the GNU Lesser General Public License, version 3",
        "the LGPL version 3",
    ],
    "MIT": ["the MIT License"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0"],
}

_GNU_GRANT = """This program is free software: you can redistribute it and/or modify it under the
    terms of the GNU {kind} Public License as published by the Free Software Foundation, either
    version {version} of the License, or (at your option) any later version."""

_BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are
    permitted provided that the following conditions are met: Redistributions of source code must
    retain the above copyright notice, this list of conditions and the following disclaimer.
    Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""

# The standard grant paragraph that each license prescribes for file headers.
GRANTS = {
    "AGPL-3.0": _GNU_GRANT.format(kind="Affero General", version="3"),
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
        this file except in compliance with the License. You may obtain a copy of the License""",
    "BSD-2-Clause": _BSD_GRANT,
    "BSD-3-Clause": f"""{_BSD_GRANT} Neither the name of the copyright holder nor the names of its
        contributors may be used to endorse or promote products derived from this software without
        specific prior written permission.""",
    "GPL-2.0": _GNU_GRANT.format(kind="General", version="2"),
    "GPL-3.0": _GNU_GRANT.format(kind="General", version="3"),
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with
        or without fee is hereby granted, provided that the above copyright notice and this
        permission notice appear in all copies.""",
    "LGPL-2.1": _GNU_GRANT.format(kind="Lesser General", version="2.1"),
    "LGPL-3.0": _GNU_GRANT.format(kind="Lesser General", version="3"),
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial
        portions of the Software.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License,
        v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one""",
    "Unlicense": """This is free and unencumbered software released into the public domain. Anyone
        is free to copy, modify, publish, use, compile, sell, or distribute this software""",
}

TEMPLATES = (
    (PROPRIETARY_LICENSE_ID, "All rights reserved"),
    *(
        (spdx, f"Licensed under {name}")
        for spdx, names in LICENSE_NAMES.items()
        for name in names
    ),
    *(
        (spdx, f"SPDX-License-Identifier: {spdx}")
        for spdx in {**LICENSE_NAMES, **GRANTS}
    ),
    *GRANTS.items(),
)

# Keywords that mark the surrounding text as a candidate. Every template must contain one.
CUE_PATTERN = (
    r"licen[sc]e|copyright|rights\s+reserved|public\s+domain|redistribut|permission"
    r"|(?:released|distributed|published|available)\s+under"
)

# Maps words that are equivalent in a notice to their canonical form.
SYNONYMS = {
    "licence": "license",
    "licenced": "licensed",
    "released": "licensed",
    "distributed": "licensed",
    "published": "licensed",
    "available": "licensed",
    "v": "version",
}

NEGATIONS = frozenset("not no never neither nor non without".split())

# Words that negate a notice from anywhere earlier in its clause, and words that start a new clause.
CLAUSE_NEGATIONS = frozenset("not no never neither nor cannot none nothing".split())
CONJUNCTIONS = frozenset("and but which while although".split())

# Verbs whose negation carries across a parenthetical, as in "is not, however, licensed".
AUXILIARIES = frozenset("is are was were has have had may must shall will".split())

# The only words that a one-line notice may omit or replace.
FILLERS = frozenset("the a version international license".split())

# Adding, removing or replacing one of these words, or any number, changes the license or
# invalidates the notice.
DECISIVE_WORDS = NEGATIONS | frozenset(
    """affero agpl apache bsd cc eclipse epl general gnu gpl isc lesser lgpl mit mozilla mpl
    attribution commercial nc nd noderivatives noncommercial sa sharealike
    only under unlicense""".split()
)
