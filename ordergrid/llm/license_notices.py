"""Wording of the common licences: short forms, file headers, and what their full texts open with.

Each notice has the short name of its licence, its words, and the passages that tell
it from its relatives. These hold five words or more and must be in a text as they are.
"""

from __future__ import annotations

import re

#: What stands before a licence's name where something is put under it.
LEADS = ["licensed under", "released under", "distributed under", "available under", "published under", "under the terms of"]
GNU = [("GPL", "General", "2"), ("GPL", "General", "3"), ("LGPL", "Library General", "2"), ("LGPL", "Lesser General", "2.1"), ("LGPL", "Lesser General", "3"), ("AGPL", "Affero General", "3")]
CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
NAMES = [
    ("Apache-2.0", ["the Apache License, Version 2.0", "the Apache License 2.0", "the Apache 2.0 License", "Apache 2.0"]),
    ("MIT", ["the MIT License", "an MIT License", "the terms of the MIT License"]),
    ("ISC", ["the ISC License", "an ISC License"]),
    ("BSD", ["the BSD License", "a BSD License", "a BSD-style License", "the BSD 2-Clause", "the BSD 3-Clause", "the 2-Clause BSD License", "the 3-Clause BSD License", "the New BSD License"]),
    ("BSL-1.0", ["the Boost Software License, Version 1.0", "the Boost Software License 1.0"]),
    ("Zlib", ["the zlib License", "the zlib/libpng License"]),
    ("Unlicense", ["the Unlicense License"]),
    ("CC0-1.0", ["CC0 1.0", "the CC0 1.0", "the Creative Commons CC0 1.0", "the Creative Commons Zero v1.0"]),
    *[(f"MPL-{v}", [f"the Mozilla Public License, Version {v}", f"the Mozilla Public License {v}", f"the Mozilla Public License, v. {v}", f"the Mozilla Public License v{v}", f"the MPL {v}", f"MPL {v}"]) for v in ("1.1", "2.0")],
    *[(f"EPL-{v}", [f"the Eclipse Public License, Version {v}", f"the Eclipse Public License {v}", f"the Eclipse Public License v. {v}", f"the Eclipse Public License v{v}"]) for v in ("1.0", "2.0")],
]


def _release(version: str) -> str:
    return version if "." in version else f"{version}.0"


for short, family, version in GNU:
    name = f"the GNU {family} Public License"
    NAMES.append((f"{short}-{_release(version)}", [f"{name}, version {version}", f"{name} {version}", f"{name} v{version}", f"the GNU {short} version {version}", f"the GNU {short} v{version}", f"the {short} version {version}", f"the {short} v{version}", f"the {short}v{version} License", f"the {short}-{_release(version)}", f"{short}-{_release(version)}"]))
for short, name in CREATIVE_COMMONS.items():
    for version in ("2.0", "2.5", "3.0", "4.0"):
        full = f"Creative Commons {name}"
        NAMES.append((f"CC-{short}-{version}", [f"CC {short} {version}", f"a CC {short} {version}", f"the CC {short} {version}", f"a {full} {version}", f"the {full} {version}", f"the {full} License {version}"]))


def _words(text: str) -> list[str]:
    return re.findall(r"[a-z0-9]+", text.lower())


def _short_forms() -> list[tuple[str, str, list[str]]]:
    forms = []
    for license, names in NAMES:
        for name in names:
            own = re.sub(r"^(?:the|an?) ", "", name)
            if len(_words(own)) >= 5:
                texts = dict.fromkeys(f"{lead} {x}" for lead in ("under", "under the terms of") for x in (name, own))
            else:
                texts = [f"{lead} {name}" for lead in LEADS if len(_words(f"{lead} {name}")) >= 5]
            # the whole form counts: a name alone may only be mentioned
            forms += [(license, text, [text]) for text in texts]
    tags = dict.fromkeys(license for license, _ in NAMES if len(_words(license)) > 1)
    tags = [(t, t) for t in tags] + [("BSD", "BSD-2-Clause"), ("BSD", "BSD-3-Clause")]
    return forms + [(license, f"SPDX-License-Identifier: {tag}", [f"SPDX-License-Identifier: {tag}"]) for license, tag in tags]


def _gnu_headers() -> list[tuple[str, str, list[str]]]:
    return [
        (
            f"{short}-{_release(version)}",
            f"is free software{mark} you can redistribute it and/or modify it under the terms of the GNU {family} Public License as published by the Free Software Foundation{before} version {version} of the License",
            [f"the GNU {family} Public License as", f"version {version} of the License"],
        )
        for short, family, version in GNU
        for mark, before in ((":", ", either"), (";", ","))
    ]


NOTICES = [
    *_short_forms(),
    *_gnu_headers(),
    *[
        (f"CC-{short}-4.0", f"to be bound by the terms and conditions of this Creative Commons {name} 4.0 International Public License", [f"of this Creative Commons {name} 4.0"])
        for short, name in CREATIVE_COMMONS.items()
    ],
    *[
        (f"CC-{short}-{version}", f"Creative Commons Legal Code {name} {version}", [f"Legal Code {name} {version}"])
        for short, name in CREATIVE_COMMONS.items()
        for version in ("2.0", "2.5", "3.0")
    ],
    *[
        (f"GFDL-{version}", f"Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free Documentation License, Version {version} or any later version published by the Free Software Foundation", [f"GNU Free Documentation License, Version {version}"])
        for version in ("1.1", "1.2", "1.3")
    ],
    *[
        (f"EPL-{version}", f"Eclipse Public License - v {version} The accompanying program is provided under the terms of this Eclipse Public License", [f"Eclipse Public License - v {version} The accompanying program"])
        for version in ("1.0", "2.0")
    ],
    ("Artistic-1.0", "The intent of this document is to state the conditions under which a Package may be copied, such that the Copyright Holder maintains some semblance of artistic control", ["some semblance of artistic control"]),
    ("Artistic-2.0", "This license establishes the terms under which a given free software Package may be copied, modified, distributed, and/or redistributed", ["a given free software Package may be copied"]),
    ("LGPL-2.0", "This license, the Library General Public License, applies to some specially designated Free Software Foundation software", ["the Library General Public License, applies to some"]),
    ("Apache-2.0", "Apache License Version 2.0, January 2004", ["Apache License Version 2.0, January 2004"]),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files", ["copy of this software and associated documentation files"]),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies", ["fee is hereby granted, provided that the above copyright notice and this permission notice appear"]),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted. The software is provided as is", ["fee is hereby granted. The software is provided"]),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met", ["Redistribution and use in source and binary forms"]),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license", ["accompanying documentation covered by this license"]),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely", ["to alter it and redistribute it freely"]),
    ("Unlicense", "This is free and unencumbered software released into the public domain", ["free and unencumbered software released into the public domain"]),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to this work", ["waived all copyright and related or neighboring rights to"]),
    ("CC0-1.0", "Creative Commons Legal Code CC0 1.0 Universal", ["Legal Code CC0 1.0 Universal"]),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", ["Mozilla Public License, v. 2.0"]),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1", ["Mozilla Public License Version 1.1"]),
    ("GPL-2.0", "This General Public License applies to most of the Free Software Foundation's software and to any other program whose authors commit to using it", ["This General Public License applies to most"]),
    ("GPL-3.0", "The GNU General Public License is a free, copyleft license for software and other kinds of works", ["The GNU General Public License is a free, copyleft license for software and other"]),
    ("AGPL-3.0", "The GNU Affero General Public License is a free, copyleft license for software and other kinds of works", ["The GNU Affero General Public License is a free"]),
    ("LGPL-2.1", "GNU Lesser General Public License Version 2.1, February 1999", ["GNU Lesser General Public License Version 2.1, February 1999"]),
    ("LGPL-3.0", "This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3 of the GNU General Public License", ["GNU Lesser General Public License incorporates", "terms and conditions of version 3 of"]),
]
