"""Default license name and notice templates for license detection."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A text pattern that identifies a license.

    Square brackets in ``text`` mark key phrases, which must match exactly; the remaining words may match
    partially. ``confidence`` is the score assigned to a full match.
    """

    name: str
    label: str
    text: str
    confidence: float = 1.0


# A license name on its own may be just a mention, so it gets lower confidence than a notice.
LICENSE_NAMES = (
    LicenseTemplate("mit-name", "mit", "[MIT License]", 0.5),
    LicenseTemplate("apache-name", "apache", "[Apache License]", 0.5),
    LicenseTemplate("gpl-name", "gpl", "[General Public License]", 0.5),
)

# Opening text of public licenses, their recommended file headers, and common one-line notices.
LICENSE_NOTICES = (
    LicenseTemplate("mit-notice", "mit", "Released [under the MIT License]"),
    LicenseTemplate(
        "mit-grant",
        "mit",
        "[Permission is hereby granted, free of charge], to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software [without restriction]',
    ),
    LicenseTemplate(
        "apache-notice", "apache", "Licensed under the [Apache License], Version 2.0"
    ),
    LicenseTemplate("apache-link", "apache", "www.[apache.org/licenses/LICENSE]-2.0"),
    LicenseTemplate(
        "gpl-notice",
        "gpl",
        "This work is licensed under the [GNU General Public License], version 3",
    ),
    LicenseTemplate(
        "gpl-header",
        "gpl",
        "This program is [free software]: you can redistribute it and/or modify it under the terms of the "
        "[GNU General Public License] as published by the Free Software Foundation",
    ),
    LicenseTemplate(
        "lgpl-notice", "lgpl", "under the GNU [Lesser General Public License]"
    ),
    LicenseTemplate(
        "agpl-notice", "agpl", "under the GNU [Affero General Public License]"
    ),
    LicenseTemplate(
        "gfdl-notice", "gfdl", "under the [GNU Free Documentation License]"
    ),
    LicenseTemplate(
        "mpl-notice", "mpl", "the terms of the [Mozilla Public License], v. 2.0"
    ),
    LicenseTemplate(
        "epl-notice", "epl", "under the terms of the [Eclipse Public License]"
    ),
    LicenseTemplate(
        "boost-notice",
        "bsl",
        "Distributed under the [Boost Software License], Version 1.0",
    ),
    LicenseTemplate(
        "bsd-grant",
        "bsd",
        "[Redistribution and use] in [source and binary forms], with or without modification, are permitted "
        "provided that the following conditions are met",
    ),
    LicenseTemplate(
        "isc-grant",
        "isc",
        "[Permission to use, copy, modify], and/or distribute this software for any purpose [with or without fee] "
        "is hereby granted",
    ),
    LicenseTemplate(
        "unlicense",
        "unlicense",
        "This is [free and unencumbered software] released into the public domain",
    ),
    LicenseTemplate("cc0-notice", "cc0", "[CC0 1.0] Universal"),
    LicenseTemplate("cc-by-notice", "cc-by", "Licensed under [CC BY 4.0]"),
    LicenseTemplate("cc-by-sa-notice", "cc-by-sa", "Licensed under [CC BY-SA] 4.0"),
    LicenseTemplate("cc-by-nc-notice", "cc-by-nc", "Licensed under [CC BY-NC] 4.0"),
    LicenseTemplate("cc-by-nd-notice", "cc-by-nd", "Licensed under [CC BY-ND] 4.0"),
    LicenseTemplate(
        "cc-by-title",
        "cc-by",
        "[Creative Commons Attribution 4.0] International License",
    ),
    LicenseTemplate(
        "cc-by-sa-title", "cc-by-sa", "[Creative Commons Attribution-ShareAlike] 4.0"
    ),
    LicenseTemplate(
        "cc-by-nc-title", "cc-by-nc", "[Creative Commons Attribution-NonCommercial] 4.0"
    ),
    LicenseTemplate(
        "rights-reserved", "all-rights-reserved", "[All rights reserved]", 0.5
    ),
    *(
        LicenseTemplate(f"{label}-spdx", label, f"[SPDX-License-Identifier: {label}]")
        for label in (
            "agpl",
            "apache",
            "bsd",
            "cc0",
            "epl",
            "gpl",
            "isc",
            "lgpl",
            "mit",
            "mpl",
            "unlicense",
        )
    ),
)

TEMPLATES = LICENSE_NAMES + LICENSE_NOTICES
