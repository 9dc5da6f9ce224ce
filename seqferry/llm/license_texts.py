"""Text templates for common licenses and license notices, identified by SPDX id."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """A license text and the words every match must contain. The first one anchors the search and should be rare."""

    license: str
    category: str
    required: str
    text: str


# Ordered from least to most restrictive.
CATEGORIES = ("public_domain", "permissive", "copyleft", "restricted")

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution."""

_BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at"""

_MOZILLA = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
was not distributed with this file, You can obtain one at"""

_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any
purpose, commercial or non-commercial, and by any means."""

_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
{variant} General Public License as published by the Free Software Foundation, either version {version} of the License,
or (at your option) any later version."""
_GNU_NOTICE = (
    "licensed under the GNU {variant} General Public License, version {version}"
)
_GNU_LICENSES = {
    "GPL-2.0": ("", "2"),
    "GPL-3.0": ("", "3"),
    "LGPL-2.1": ("Lesser", "2.1"),
    "LGPL-3.0": ("Lesser", "3"),
    "AGPL-3.0": ("Affero", "3"),
}

# Maps each Creative Commons license code to its name and category.
_CREATIVE_COMMONS = {
    "BY": ("Attribution", "permissive"),
    "BY-SA": ("Attribution-ShareAlike", "copyleft"),
    "BY-ND": ("Attribution-NoDerivatives", "restricted"),
    "BY-NC": ("Attribution-NonCommercial", "restricted"),
    "BY-NC-SA": ("Attribution-NonCommercial-ShareAlike", "restricted"),
    "BY-NC-ND": ("Attribution-NonCommercial-NoDerivatives", "restricted"),
}

DEFAULT_TEMPLATES = (
    LicenseTemplate("Unlicense", "public_domain", "unencumbered", _UNLICENSE),
    LicenseTemplate("CC0-1.0", "public_domain", "cc0", "CC0 1.0 Universal"),
    LicenseTemplate("MIT", "permissive", "sublicense permission", _MIT),
    LicenseTemplate(
        "MIT", "permissive", "mit license", "released under the MIT License"
    ),
    LicenseTemplate("ISC", "permissive", "fee permission", _ISC),
    LicenseTemplate("BSD-2-Clause", "permissive", "redistribution", _BSD),
    LicenseTemplate(
        "BSD-3-Clause",
        "permissive",
        "redistribution endorse",
        f"{_BSD} {_BSD_THIRD_CLAUSE}",
    ),
    LicenseTemplate("Apache-2.0", "permissive", "apache 2", _APACHE),
    LicenseTemplate(
        "Apache-2.0",
        "permissive",
        "apache 2",
        "licensed under the Apache License, Version 2.0",
    ),
    LicenseTemplate("MPL-2.0", "copyleft", "mozilla 2", _MOZILLA),
    *(
        LicenseTemplate(
            spdx_id,
            "copyleft",
            f"gnu {variant} {version}",
            text.format(variant=variant, version=version),
        )
        for spdx_id, (variant, version) in _GNU_LICENSES.items()
        for text in (_GNU_HEADER, _GNU_NOTICE)
    ),
    *(
        LicenseTemplate(f"CC-{code}-4.0", category, required, text)
        for code, (name, category) in _CREATIVE_COMMONS.items()
        for required, text in (
            (f"cc {code} 4", f"licensed under CC {code} 4.0"),
            (
                f"commons {name} 4",
                f"licensed under a Creative Commons {name} 4.0 International License",
            ),
        )
    ),
    LicenseTemplate(
        "LicenseRef-Reserved", "restricted", "reserved rights", "All rights reserved"
    ),
)
