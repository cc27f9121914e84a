"""Templates for license detection: common license names and standard notices."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """A license pattern. Without ``key_phrases``, ``text`` must match word for word.

    With ``key_phrases``, every phrase is required, but the rest of the text may vary slightly.
    """

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


# Every occurrence of these three mentions is reported.
CORE_MENTIONS = (
    LicenseTemplate("mit", "under the MIT license"),
    LicenseTemplate("apache-2", "Apache License, Version 2"),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
)

# SPDX identifier prefix for each license label.
SPDX_IDENTIFIERS = {
    "agpl": "AGPL",
    "apache-2": "Apache-2.0",
    "boost": "BSL-1.0",
    "bsd": "BSD",
    "epl": "EPL",
    "gpl-2": "GPL-2.0",
    "gpl-3": "GPL-3.0",
    "isc": "ISC",
    "lgpl": "LGPL",
    "mit": "MIT",
    "mpl-2": "MPL-2.0",
    "unlicense": "Unlicense",
    "zlib": "Zlib",
}

# Common aliases for each license label.
LICENSE_NAMES = {
    "agpl": ("GNU Affero General Public License", "AGPLv3"),
    "apache-2": ("Apache License 2.0",),
    "boost": ("Boost Software License",),
    "bsd": ("BSD License", "BSD 2-Clause", "BSD 3-Clause"),
    "cc-by": ("CC BY 3.0", "CC BY 4.0", "Creative Commons Attribution 4.0"),
    "cc-by-nc": ("Creative Commons Attribution-NonCommercial",),
    "cc-by-nd": ("CC BY-ND", "Creative Commons Attribution-NoDerivatives"),
    "cc-by-sa": ("CC BY-SA", "Creative Commons Attribution-ShareAlike"),
    "cc0": ("CC0 1.0",),
    "epl": ("Eclipse Public License",),
    "gfdl": ("GNU Free Documentation License",),
    "gpl-2": ("GNU General Public License, version 2", "GPLv2", "GPL v2"),
    "gpl-3": ("GNU General Public License, version 3", "GPLv3", "GPL v3"),
    "isc": ("ISC License",),
    "lgpl": ("GNU Lesser General Public License", "LGPLv2", "LGPLv3"),
    "mit": ("MIT License", "MIT Licence"),
    "mpl-2": ("Mozilla Public License, version 2.0", "Mozilla Public License 2.0"),
    "zlib": ("zlib License",),
}

MENTIONS = (
    *(
        LicenseTemplate(label, f"SPDX-License-Identifier: {prefix}")
        for label, prefix in SPDX_IDENTIFIERS.items()
    ),
    *(
        LicenseTemplate(label, name)
        for label, names in LICENSE_NAMES.items()
        for name in names
    ),
)

# Opening sentences of the standard license notices.
NOTICES = (
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
        ("free of charge", "without restriction"),
    ),
    LicenseTemplate(
        "apache-2",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License.",
        ("Apache License", "2.0", "in compliance with"),
    ),
    *(
        LicenseTemplate(
            f"gpl-{version}",
            "This program is free software: you can redistribute it and/or modify it under the "
            "terms of the GNU General Public License as published by the Free Software "
            f"Foundation, either version {version} of the License",
            ("GNU General Public License", f"version {version}"),
        )
        for version in (2, 3)
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
        ("with or without fee", "is hereby granted"),
    ),
    LicenseTemplate(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ("Mozilla Public License", "2.0"),
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
        ("free and unencumbered", "public domain"),
    ),
)

TEMPLATES = (*CORE_MENTIONS, *MENTIONS, *NOTICES)
