"""Templates for licence detection: standard notices and common short statements."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """One wording of a licence, labelled with its SPDX identifier."""

    license: str
    wording: str


# Every template contains one of these words, and only text near one of them is scanned.
CUE_WORDS = (
    "license",
    "licensed",
    "permission",
    "redistribution",
    "reserved",
    "unencumbered",
)

# Words that negate a statement or change which licence it refers to. Numbers can also change the licence.
DECISIVE_WORDS = frozenset(
    (
        "not",
        "no",
        "never",
        "neither",
        "only",
        "later",
        "lesser",
        "affero",
        "nc",
        "nd",
        "sa",
        "noncommercial",
        "noderivatives",
        "sharealike",
    )
)

_BSD_TERMS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
    "that the following conditions are met: Redistributions of source code must retain the above copyright "
    "notice, this list of conditions and the following disclaimer. Redistributions in binary form must "
    "reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
    "documentation and/or other materials provided with the distribution."
)

# Grant clauses from public licence texts.
LICENSE_NOTICES = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, '
        "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
        "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
        "subject to the following conditions:"
    ),
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License."
    ),
    "BSD-2-Clause": _BSD_TERMS,
    "BSD-3-Clause": (
        f"{_BSD_TERMS} Neither the name of the copyright holder nor the names of its contributors may be used "
        "to endorse or promote products derived from this software without specific prior written permission."
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
        "is hereby granted, provided that the above copyright notice and this permission notice appear in all "
        "copies."
    ),
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
}

# Licence names as they appear after "licensed under" or "released under" in a short statement.
LICENSE_NAMES = {
    "MIT": ("the MIT License",),
    "Apache-2.0": ("the Apache License, Version 2.0", "the Apache 2.0 License"),
    "BSD-2-Clause": ("the BSD 2-Clause License",),
    "BSD-3-Clause": ("the BSD 3-Clause License",),
    "ISC": ("the ISC License",),
    "MPL-2.0": ("the Mozilla Public License 2.0",),
    "CC0-1.0": ("the CC0 1.0 Universal license",),
}

# Licence families with generated templates: (SPDX id, name, version) for GNU, (elements, full name) for CC.
GNU_LICENSES = (
    ("GPL-2.0", "General Public License", "2"),
    ("GPL-3.0", "General Public License", "3"),
    ("LGPL-2.1", "Lesser General Public License", "2.1"),
    ("LGPL-3.0", "Lesser General Public License", "3"),
    ("AGPL-3.0", "Affero General Public License", "3"),
)
CREATIVE_COMMONS_LICENSES = (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)


def build_standard_templates() -> list[LicenseTemplate]:
    """Build the templates for all licences defined in this module."""
    templates = [
        LicenseTemplate(spdx_id, notice) for spdx_id, notice in LICENSE_NOTICES.items()
    ]
    templates += [
        LicenseTemplate(spdx_id, f"under {name}")
        for spdx_id, names in LICENSE_NAMES.items()
        for name in names
    ]
    for spdx_id, name, version in GNU_LICENSES:
        notice = (
            f"you can redistribute it and/or modify it under the terms of the GNU {name} as published by the "
            f"Free Software Foundation, either version {version} of the License, or (at your option) any later "
            "version."
        )
        templates.append(LicenseTemplate(f"{spdx_id}-or-later", notice))
        templates.append(
            LicenseTemplate(spdx_id, f"under the GNU {name}, version {version}")
        )
    for elements, full_name in CREATIVE_COMMONS_LICENSES:
        for version in ("3.0", "4.0"):
            spdx_id = f"CC-{elements}-{version}"
            templates.append(
                LicenseTemplate(spdx_id, f"licensed under CC {elements} {version}")
            )
            templates.append(
                LicenseTemplate(
                    spdx_id, f"licensed under a Creative Commons {full_name} {version}"
                )
            )
    return templates
