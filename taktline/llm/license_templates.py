"""Built-in licence templates: names, standard headers and the text of short licences."""

from __future__ import annotations

import re

ALL_RIGHTS_RESERVED = "LicenseRef-all-rights-reserved"

# SPDX identifiers mapped to the aliases used in licence notices.
LICENSE_NAMES = {
    "MIT": ["MIT License"],
    "ISC": ["ISC License"],
    "Apache-2.0": ["Apache License, Version 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License"],
    "MPL-2.0": ["Mozilla Public License, version 2.0"],
    "EPL-2.0": ["Eclipse Public License, version 2.0"],
    "GPL-2.0": ["GNU General Public License, version 2", "GPLv2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GPLv3"],
    "LGPL-2.0": ["GNU Library General Public License, version 2"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "LGPLv3"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "AGPLv3"],
    "CC0-1.0": ["Creative Commons Zero 1.0 Universal", "CC0 1.0 Universal"],
    "CC-BY-4.0": ["Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": [
        "Creative Commons Attribution-ShareAlike 4.0 International License"
    ],
    "CC-BY-NC-4.0": [
        "Creative Commons Attribution-NonCommercial 4.0 International License"
    ],
    "CC-BY-ND-4.0": [
        "Creative Commons Attribution-NoDerivatives 4.0 International License"
    ],
    "CC-BY-NC-SA-4.0": [],
    "CC-BY-NC-ND-4.0": [],
    "Unlicense": [],
}

_GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the GNU {kind}General Public License as published by the Free Software Foundation, either "
    "version {version} of the License, or (at your option) any later version."
)
_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: Redistributions of source code must "
    "retain the above copyright notice, this list of conditions and the following disclaimer. "
    "Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)

# Published text of each licence: its standard header, or the grant clause of a short licence.
LICENSE_TEXTS = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions:"
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies."
    ),
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at"
    ),
    "BSD-2-Clause": _BSD_CONDITIONS,
    "BSD-3-Clause": (
        f"{_BSD_CONDITIONS} Neither the name of the copyright holder nor the names of its "
        "contributors may be used to endorse or promote products derived from this software "
        "without specific prior written permission."
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file, You can obtain one at"
    ),
    "GPL-2.0": _GNU_HEADER.format(kind="", version="2"),
    "GPL-3.0": _GNU_HEADER.format(kind="", version="3"),
    "LGPL-2.0": _GNU_HEADER.format(kind="Library ", version="2"),
    "LGPL-2.1": _GNU_HEADER.format(kind="Lesser ", version="2.1"),
    "LGPL-3.0": _GNU_HEADER.format(kind="Lesser ", version="3"),
    "AGPL-3.0": _GNU_HEADER.format(kind="Affero ", version="3"),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    ALL_RIGHTS_RESERVED: "All rights reserved.",
}

# Keywords that a notice must contain to match each licence text, regardless of similarity.
LICENSE_KEYWORDS = {
    "MIT": "without restriction sublicense sell",
    "ISC": "any purpose with without fee",
    "Apache-2.0": "Apache 2.0",
    "BSD-2-Clause": "redistributions binary retain reproduce",
    "BSD-3-Clause": "redistributions binary retain reproduce endorse",
    "MPL-2.0": "Mozilla 2.0",
    "GPL-2.0": "GNU General 2",
    "GPL-3.0": "GNU General 3",
    "LGPL-2.0": "GNU Library 2",
    "LGPL-2.1": "GNU Lesser 2.1",
    "LGPL-3.0": "GNU Lesser 3",
    "AGPL-3.0": "GNU Affero 3",
    "Unlicense": "unencumbered",
    ALL_RIGHTS_RESERVED: "rights reserved",
}

SPDX_TAG_PREFIX = "SPDX-License-Identifier: "
_GRANT_PREFIX = "Licensed under the "


def built_in_templates() -> list[tuple[str, str]]:
    """Return the built-in templates as ``(spdx_id, text)`` pairs."""
    notices = [
        (spdx_id, _GRANT_PREFIX + name)
        for spdx_id, aliases in LICENSE_NAMES.items()
        for name in (spdx_id, *aliases)
    ]
    tags = [(spdx_id, SPDX_TAG_PREFIX + spdx_id) for spdx_id in LICENSE_NAMES]
    return [*notices, *tags, *LICENSE_TEXTS.items()]


def get_template_keywords(spdx_id: str, text: str) -> str:
    """Return the required keywords for a built-in template.

    For a name or tag template, these are the words of the licence name minus stop words.
    """
    if text == LICENSE_TEXTS.get(spdx_id):
        return LICENSE_KEYWORDS[spdx_id]
    name = text.removeprefix(_GRANT_PREFIX).removeprefix(SPDX_TAG_PREFIX)
    return re.sub(r"(?i)\b(license|version|international|universal)\b", "", name)
