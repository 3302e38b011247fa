"""Standard notices and headers of common licenses, keyed by SPDX identifier.

Pass custom templates to detect more licenses, for example the full texts from the SPDX list.
"""

_GNU_LICENSES = {
    "GPL-1.0": ("GNU General Public License", "1"),
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.0": ("GNU Library General Public License", "2"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
    "GFDL-1.2": ("GNU Free Documentation License", "1.2"),
    "GFDL-1.3": ("GNU Free Documentation License", "1.3"),
}
_CREATIVE_COMMONS_LICENSES = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
# License names as they appear in one-line notices.
_LICENSE_NAMES = [
    ("MIT", "the MIT License"),
    ("ISC", "the ISC License"),
    ("Apache-2.0", "the Apache License, Version 2.0"),
    ("BSD-2-Clause", "the BSD 2-Clause License"),
    ("BSD-3-Clause", "the BSD 3-Clause License"),
    ("MPL-1.1", "the Mozilla Public License, Version 1.1"),
    ("MPL-2.0", "the Mozilla Public License 2.0"),
    ("EPL-1.0", "the Eclipse Public License 1.0"),
    ("EPL-2.0", "the Eclipse Public License 2.0"),
    ("BSL-1.0", "the Boost Software License, Version 1.0"),
    ("Artistic-1.0", "the Artistic License"),
    ("Artistic-2.0", "the Artistic License 2.0"),
    ("CC0-1.0", "CC0 1.0 Universal"),
    *(
        (spdx, f"the {name}, version {version}")
        for spdx, (name, version) in _GNU_LICENSES.items()
    ),
    *((f"CC-{code}-4.0", f"CC {code} 4.0") for code in _CREATIVE_COMMONS_LICENSES),
    *(
        (f"CC-{code}-4.0", f"a Creative Commons {name} 4.0 International License")
        for code, name in _CREATIVE_COMMONS_LICENSES.items()
    ),
]
_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: Redistributions of source code must "
    "retain the above copyright notice, this list of conditions and the following disclaimer. "
    "Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)
_LICENSE_HEADERS = [
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions: "
        "The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software.",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at",
    ),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("BSD-2-Clause", _BSD_CONDITIONS),
    (
        "BSD-3-Clause",
        f"{_BSD_CONDITIONS} Neither the name of the copyright holder nor the names of its "
        "contributors may be used to endorse or promote products derived from this software "
        "without specific prior written permission.",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file, You can obtain one at",
    ),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    *(
        (spdx, f"{name} Version {version}")
        for spdx, (name, version) in _GNU_LICENSES.items()
    ),
    *(
        (
            spdx,
            "This program is free software: you can redistribute it and/or modify it under the "
            f"terms of the {name} as published by the Free Software Foundation, either version "
            f"{version} of the License, or (at your option) any later version.",
        )
        for spdx, (name, version) in _GNU_LICENSES.items()
        if "GPL" in spdx
    ),
]

# This phrase precedes many open-source licenses, so it only applies when nothing else matches.
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"
# License terms are present but do not match any template.
UNKNOWN_LICENSE = "NOASSERTION"
# Words that distinguish licenses with otherwise similar notices.
PROPER_NAMES = frozenset(
    "mit isc apache bsd mozilla mpl eclipse epl boost bsl artistic unlicense "
    "gnu lesser affero gpl lgpl agpl gfdl "
    "cc noncommercial nc noderivatives nd sharealike sa".split()
)

TEMPLATES: tuple[tuple[str, str], ...] = (
    *((spdx, f"Licensed under {name}") for spdx, name in _LICENSE_NAMES),
    *((spdx, f"Licensed under {spdx}") for spdx in _GNU_LICENSES),
    *(
        (spdx, f"SPDX-License-Identifier: {spdx}")
        for spdx in dict(_LICENSE_NAMES + _LICENSE_HEADERS)
    ),
    *_LICENSE_HEADERS,
    (UNKNOWN_LICENSE, "SPDX-License-Identifier:"),
    (ALL_RIGHTS_RESERVED, "All rights reserved."),
)
