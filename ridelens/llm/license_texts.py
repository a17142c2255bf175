"""Reference data for licence scans: common licence names and passages from published texts and standard notices."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class License:
    """A licence, with its SPDX identifier where available. ``names`` are substituted into ``NOTICE_TEMPLATES``."""

    identifier: str
    family: str
    names: tuple[str, ...]
    passages: tuple[str, ...] = ()


# Templates for notices that declare a licence by name.
NOTICE_TEMPLATES = (
    "Licensed under {}.",
    "Licensed under the {}.",
    "Released under the {}.",
    "Distributed under the terms of the {}.",
    "This work is licensed under a {}.",
    "This project is licensed under the {}; see the LICENSE file for details.",
    "Content is available under {} unless otherwise noted.",
    "Use of this source code is governed by the {}.",
    "This article is published under the {}.",
    "License: {}",
    "SPDX-License-Identifier: {}",
)

# Hard negatives: sentences that mention a licence or use licensing terms without granting any rights.
MENTION_TEMPLATES = (
    "The lecture compared the history of the {} with that of other agreements.",
    "What is the difference between the {} and the rest?",
    "Critics argue that the {} is hard to read.",
    "She studied at MIT and later worked on the Apache web server and a GNU compiler.",
    "You need a license to drive, and the shop is licensed under state law.",
    "The album was released under a new name, and version 2 came in 2004.",
    "All rights of the general public were debated in the House of Commons.",
    "This work is about free software, copyright and the terms of a creative trade.",
)

# Phrases that can follow "released under" or "published under" but are not licences.
NON_LICENSE_NAMES = (
    "a pen name",
    "close supervision",
    "",
    *(f"name of version {version}" for version in ("1.0", "2.0", "2.1", "3", "4.0")),
)

# Licences outside the listed families, used as examples of the classifier's ``unknown`` class.
OTHER_LICENSE_NAMES = (
    "Academic Free License version 3.0",
    "Artistic License 2.0",
    "Boost Software License, Version 1.0",
    "Business Source License 1.1",
    "Common Development and Distribution License",
    "Eclipse Public License 2.0",
    "European Union Public Licence v1.2",
    "LaTeX Project Public License",
    "Microsoft Public License",
    "Open Database License",
    "Open Government Licence v3.0",
    "PostgreSQL License",
    "Python Software Foundation License Version 2",
    "Server Side Public License, version 1",
    "SIL Open Font License, Version 1.1",
    "zlib License",
)

_GNU_GRANT = (
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License as "
    "published by the Free Software Foundation, either version {} of the License"
)
# Creative Commons licence conditions, mapped from abbreviation to full name.
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def _build_gnu_license(family: str, variant: str, version: str) -> License:
    short_version = version.removesuffix(".0")
    names = (
        f"GNU {variant} Public License, version {short_version}",
        f"GNU {variant} Public License v{short_version}",
        f"GNU {family} v{short_version}",
        f"{family}v{short_version} license",
        f"{family}-{version}",
    )
    return License(
        f"{family}-{version}",
        family,
        names,
        (_GNU_GRANT.format(variant, short_version),),
    )


def _build_cc_license(conditions: str, version: str) -> License:
    names = (
        f"CC {conditions} {version}",
        f"Creative Commons {_CREATIVE_COMMONS[conditions]} {version}",
    )
    return License(f"CC-{conditions}-{version}", f"CC-{conditions[:5]}", names)


LICENSES = (
    License(
        "MIT",
        "MIT",
        ("MIT License", "MIT Licence", "Expat License", "MIT"),
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            'associated documentation files (the "Software"), to deal in the Software without restriction',
            "The above copyright notice and this permission notice shall be included in all copies or substantial "
            "portions of the Software.",
        ),
    ),
    License(
        "ISC",
        "ISC",
        ("ISC License", "ISC"),
        (
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
        ),
    ),
    License(
        "BSD-2-Clause",
        "BSD",
        (
            "BSD 2-Clause License",
            "2-clause BSD license",
            "Simplified BSD License",
            "BSD-2-Clause",
        ),
        (
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met:",
        ),
    ),
    License(
        "BSD-3-Clause",
        "BSD",
        (
            "BSD 3-Clause License",
            "3-clause BSD license",
            "New BSD License",
            "BSD-3-Clause",
        ),
        (
            "nor the names of its contributors may be used to endorse or promote products derived from this software "
            "without specific prior written permission.",
        ),
    ),
    License(
        "Apache-2.0",
        "Apache",
        (
            "Apache License, Version 2.0",
            "Apache License 2.0",
            "Apache License v2",
            "Apache-2.0",
        ),
        (
            'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
            "compliance with the License.",
            "Unless required by applicable law or agreed to in writing, software distributed under the License is "
            'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND',
        ),
    ),
    License(
        "MPL-2.0",
        "MPL",
        (
            "Mozilla Public License, version 2.0",
            "Mozilla Public License 2.0",
            "MPL-2.0",
        ),
        (
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ),
    ),
    _build_gnu_license("GPL", "General", "2.0"),
    _build_gnu_license("GPL", "General", "3.0"),
    _build_gnu_license("LGPL", "Lesser General", "2.1"),
    _build_gnu_license("LGPL", "Lesser General", "3.0"),
    _build_gnu_license("AGPL", "Affero General", "3.0"),
    *(
        _build_cc_license(conditions, version)
        for conditions in _CREATIVE_COMMONS
        for version in ("2.0", "3.0", "4.0")
    ),
    License(
        "CC0-1.0",
        "public-domain",
        ("CC0 1.0", "Creative Commons Zero", "CC0 Public Domain Dedication"),
        ("has waived all copyright and related or neighboring rights to this work.",),
    ),
    License(
        "Unlicense",
        "public-domain",
        ("Unlicense",),
        ("This is free and unencumbered software released into the public domain.",),
    ),
    License(
        "all-rights-reserved",
        "proprietary",
        (),
        (
            "All rights reserved.",
            "Alle Rechte vorbehalten.",
            "Tous droits réservés.",
            "Todos los derechos reservados.",
            "No part of this publication may be reproduced, distributed, or transmitted in any form or by any means",
        ),
    ),
)
