"""Templates for common license notices."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license identifier and the text of a notice that declares it."""

    license: str
    text: str


# License names as they appear after "licensed under" or "released under", keyed by SPDX identifier.
_LICENSE_NAMES = {
    "AGPL-3.0": ["the GNU Affero General Public License, version 3"],
    "Apache-2.0": [
        "the Apache License, Version 2.0",
        "the Apache License 2.0",
        "the Apache 2.0 license",
    ],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "CC0-1.0": ["CC0 1.0", "the CC0 1.0 Universal"],
    "GFDL-1.3": ["the GNU Free Documentation License, version 1.3"],
    "GPL-2.0": ["the GNU General Public License, version 2"],
    "GPL-3.0": ["the GNU General Public License, version 3"],
    "ISC": ["the ISC License"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
    "LicenseRef-GPL-Unversioned": ["the GNU General Public License"],
    "MIT": ["the MIT License", "the terms of the MIT License"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0"],
}

# Creative Commons license conditions and their six valid combinations.
_CC_CONDITIONS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_COMBINATIONS = ["BY", "BY-NC", "BY-NC-ND", "BY-NC-SA", "BY-ND", "BY-SA"]
_CC_LICENSE_NAMES = {
    f"CC-{code}-{version}": [
        f"CC {code} {version}",
        f"a Creative Commons {'-'.join(_CC_CONDITIONS[part] for part in code.split('-'))} {version}",
    ]
    for code in _CC_COMBINATIONS
    for version in ("3.0", "4.0")
}

# The opening sentences of standard license texts and file headers.
_LICENSE_PASSAGES = {
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License."
    ),
    "GPL-2.0-or-later": (
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
        "the Free Software Foundation; either version 2 of the License, or (at your option) any later version."
    ),
    "GPL-3.0-or-later": (
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
        "the Free Software Foundation, either version 3 of the License, or (at your option) any later version."
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
    "LicenseRef-BSD-Family": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met"
    ),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction'
    ),
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}

TEMPLATES = (
    *(
        LicenseTemplate(license, f"under {name}")
        for license, names in (_LICENSE_NAMES | _CC_LICENSE_NAMES).items()
        for name in names
    ),
    *(
        LicenseTemplate(license, passage)
        for license, passage in _LICENSE_PASSAGES.items()
    ),
    *(
        LicenseTemplate(license, f"SPDX-License-Identifier: {license}")
        for license in _LICENSE_NAMES | _CC_LICENSE_NAMES | _LICENSE_PASSAGES
        if not license.startswith("LicenseRef-")
    ),
)
