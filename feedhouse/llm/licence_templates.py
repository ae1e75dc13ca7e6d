"""Default licence notices and texts, used when a scan is not given custom templates."""

from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedhouse.operators.conform import literal_rows

RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Common one-line licence notices.
NOTICE_TEMPLATES = (
    "Licensed under the {}.",
    "Released under the {}.",
    "Distributed under the terms of the {}.",
    "This work is licensed under the {}.",
)

# Abbreviations and full names of the six Creative Commons licences.
CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}

# SPDX identifiers mapped to the licence names used in notices.
LICENCE_NAMES = {
    "AGPL-3.0": ("GNU Affero General Public License, version 3",),
    "Apache-2.0": ("Apache License, Version 2.0",),
    "BSD-2-Clause": ("BSD 2-Clause License",),
    "BSD-3-Clause": ("BSD 3-Clause License",),
    **{
        f"CC-{abbrev}-4.0": (
            f"CC {abbrev} 4.0",
            f"Creative Commons {name} 4.0 International License",
        )
        for abbrev, name in CREATIVE_COMMONS.items()
    },
    "CC0-1.0": ("CC0 1.0 Universal Public Domain Dedication",),
    "GFDL-1.2": ("GNU Free Documentation License, Version 1.2",),
    "GFDL-1.3": ("GNU Free Documentation License, Version 1.3",),
    "GPL-1.0": ("GNU General Public License, version 1",),
    "GPL-2.0": ("GNU General Public License, version 2",),
    "GPL-3.0": ("GNU General Public License, version 3",),
    "ISC": ("ISC License",),
    "LGPL-2.0": ("GNU Library General Public License, version 2",),
    "LGPL-2.1": ("GNU Lesser General Public License, version 2.1",),
    "LGPL-3.0": ("GNU Lesser General Public License, version 3",),
    "MIT": ("MIT License",),
    "MPL-1.1": ("Mozilla Public License Version 1.1",),
    "MPL-2.0": ("Mozilla Public License, v. 2.0",),
}

_GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the GNU {} as published by the Free Software Foundation, either version {} of the License, "
    "or (at your option) any later version."
)
_BSD_GRANT = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: Redistributions of source code "
    "must retain the above copyright notice, this list of conditions and the following "
    "disclaimer. Redistributions in binary form must reproduce the above copyright notice, this "
    "list of conditions and the following disclaimer in the documentation and/or other materials "
    "provided with the distribution."
)
_BSD_THIRD_CLAUSE = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to "
    "endorse or promote products derived from this software without specific prior written "
    "permission."
)

# Standard headers and grants, as published by the licence stewards.
HEADERS = {
    "AGPL-3.0": _GNU_HEADER.format("Affero General Public License", "3"),
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this '
        "file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0"
    ),
    "BSD-2-Clause": _BSD_GRANT,
    "BSD-3-Clause": f"{_BSD_GRANT} {_BSD_THIRD_CLAUSE}",
    "GPL-1.0": _GNU_HEADER.format("General Public License", "1"),
    "GPL-2.0": _GNU_HEADER.format("General Public License", "2"),
    "GPL-3.0": _GNU_HEADER.format("General Public License", "3"),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with "
        "or without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies."
    ),
    "LGPL-2.0": _GNU_HEADER.format("Library General Public License", "2"),
    "LGPL-2.1": _GNU_HEADER.format("Lesser General Public License", "2.1"),
    "LGPL-3.0": _GNU_HEADER.format("Lesser General Public License", "3"),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, "
        "merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions:"
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If "
        "a copy of the MPL was not distributed with this file, You can obtain one at "
        "https://mozilla.org/MPL/2.0/."
    ),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    RIGHTS_RESERVED: "All rights reserved.",
}

# Titles of the licences whose full texts are bundled in the ``licence_texts`` directory.
TITLES = {
    "Apache-2.0": "Apache License, Version 2.0, January 2004",
    "Artistic-1.0-Perl": 'The "Artistic License", Preamble',
    "CC0-1.0": "CC0 1.0 Universal",
    "GFDL-1.2": "GNU Free Documentation License, Version 1.2, November 2002",
    "GFDL-1.3": "GNU Free Documentation License, Version 1.3, 3 November 2008",
    "GPL-1.0": "GNU General Public License, Version 1, February 1989",
    "GPL-2.0": "GNU General Public License, Version 2, June 1991",
    "GPL-3.0": "GNU General Public License, Version 3, 29 June 2007",
    "LGPL-2.0": "GNU Library General Public License, Version 2, June 1991",
    "LGPL-2.1": "GNU Lesser General Public License, Version 2.1, February 1999",
    "LGPL-3.0": "GNU Lesser General Public License, Version 3, 29 June 2007",
    "MPL-1.1": "Mozilla Public License, Version 1.1",
    "MPL-2.0": "Mozilla Public License, Version 2.0",
}


def load_licence_text(licence: str) -> str:
    """Load the full published text of a licence listed in ``TITLES``."""
    return (
        resources.files(__package__) / "licence_texts" / f"{licence}.txt"
    ).read_text("utf-8")


def build_standard_templates(spark: SparkSession) -> DataFrame:
    """Build ``licence, text, title`` rows for headers, notices, SPDX tags and full texts.

    Only full texts have a ``title``.
    """
    notices = [*HEADERS.items(), ("BSD-3-Clause", _BSD_THIRD_CLAUSE)]
    for licence, names in LICENCE_NAMES.items():
        notices.append((licence, f"SPDX-License-Identifier: {licence}"))
        notices += [
            (licence, template.format(name))
            for name in names
            for template in NOTICE_TEMPLATES
        ]
    rows = [(licence, text, None) for licence, text in notices]
    rows += [
        (licence, load_licence_text(licence), title)
        for licence, title in TITLES.items()
    ]
    schema = StructType.fromDDL("licence string, text string, title string")
    return literal_rows(spark, schema, rows)
