"""Default notice templates for the license scanner. The longer ones quote the license text."""

from collections.abc import Sequence
from typing import NamedTuple


class Template(NamedTuple):
    """One wording of a license notice. Its `key_words` distinguish it from similar licenses and must all match."""

    license: str
    text: str
    key_words: str = ""


_CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_KINDS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")

# SPDX identifier, kind and version of the GNU licenses.
_GNU_LICENSES = (
    ("GPL-2.0", "", "2"),
    ("GPL-3.0", "", "3"),
    ("LGPL-2.1", "Lesser", "2.1"),
    ("LGPL-3.0", "Lesser", "3"),
    ("AGPL-3.0", "Affero", "3"),
)

# SPDX identifier, license name as used in one-line notices, and required keywords.
_LICENSE_NAMES = (
    ("MIT", "the MIT License", "MIT"),
    ("ISC", "the ISC License", "ISC"),
    ("Apache-2.0", "the Apache License, Version 2.0", "Apache 2"),
    ("BSD-2-Clause", "the BSD 2-Clause License", "BSD 2"),
    ("BSD-3-Clause", "the BSD 3-Clause License", "BSD 3"),
    ("MPL-2.0", "the Mozilla Public License 2.0", "Mozilla 2"),
    ("CC0-1.0", "CC0 1.0", "CC0"),
    *(
        (
            spdx_id,
            f"the GNU {kind} General Public License, version {v}",
            f"GNU {kind} {v}",
        )
        for spdx_id, kind, v in _GNU_LICENSES
    ),
    *((f"CC-{kind}-4.0", f"CC {kind} 4.0", f"CC {kind} 4") for kind in _CC_KINDS),
    *(
        (
            f"CC-{kind}-4.0",
            f"a Creative Commons {terms} 4.0 International License",
            f"Commons {terms} 4",
        )
        for kind in _CC_KINDS
        for terms in ["-".join(_CC_TERMS[term] for term in kind.split("-"))]
    ),
)

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at"""

_BSD_2 = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution."""

_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_MPL = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
not distributed with this file, You can obtain one at"""

_GNU_HEADER = """is free software: you can redistribute it and/or modify it under the terms of the GNU {} General Public
License as published by the Free Software Foundation, either version {} of the License"""

TEMPLATES: Sequence[Template] = (
    Template("All-Rights-Reserved", "All rights reserved."),
    Template(
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
        "unencumbered",
    ),
    Template("MIT", _MIT),
    Template("ISC", _ISC),
    Template("Apache-2.0", _APACHE, "Apache 2"),
    Template("BSD-2-Clause", _BSD_2),
    Template("BSD-3-Clause", f"{_BSD_2} {_BSD_THIRD_CLAUSE}", "endorse"),
    Template("MPL-2.0", _MPL, "Mozilla 2"),
    *(
        Template(spdx_id, _GNU_HEADER.format(kind, version), f"GNU {kind} {version}")
        for spdx_id, kind, version in _GNU_LICENSES
    ),
    *(
        Template(spdx_id, f"{verb} under {name}", key_words)
        for spdx_id, name, key_words in _LICENSE_NAMES
        for verb in ("Licensed", "Released")
    ),
)
