"""Licence notices by SPDX identifier: short forms, file headers and whole texts."""

from __future__ import annotations

from importlib.resources import files
from typing import NamedTuple


class Notice(NamedTuple):
    """A notice, the phrases that a match must hold, and those it must not."""

    licence: str
    text: str
    needs: tuple[str, ...] = ()
    bars: tuple[str, ...] = ()


#: The names that short notices use.
NAMES: dict[str, tuple[str, ...]] = {
    "0BSD": ("BSD Zero Clause License", "Zero-Clause BSD"),
    "AGPL-3.0": ("AGPLv3",),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"),
    "Artistic-1.0-Perl": (),
    "Artistic-2.0": ("Artistic License 2.0",),
    "BSD-2-Clause": ("BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "3-Clause BSD License", "New BSD License"),
    "BSD-4-Clause": ("BSD 4-Clause License", "4-Clause BSD License"),
    "BSL-1.0": ("Boost Software License, Version 1.0",),
    "CC0-1.0": ("CC0 1.0", "CC0 1.0 Universal"),
    "EPL-1.0": ("Eclipse Public License 1.0", "Eclipse Public License v1.0"),
    "EPL-2.0": ("Eclipse Public License 2.0", "Eclipse Public License v. 2.0"),
    "EUPL-1.2": ("European Union Public Licence 1.2", "EUPL, Version 1.2"),
    "GFDL-1.2": ("GNU Free Documentation License, Version 1.2",),
    "GFDL-1.3": ("GNU Free Documentation License, Version 1.3",),
    "GPL-1.0": ("GPLv1",),
    "GPL-2.0": ("GPLv2",),
    "GPL-3.0": ("GPLv3",),
    "ISC": ("ISC License",),
    "LGPL-2.0": ("LGPLv2",),
    "LGPL-2.1": ("LGPLv2.1",),
    "LGPL-3.0": ("LGPLv3",),
    "MIT": ("MIT License",),
    "MIT-0": ("MIT No Attribution License",),
    "MPL-1.1": ("Mozilla Public License, Version 1.1",),
    "MPL-2.0": ("Mozilla Public License, v. 2.0", "Mozilla Public License, Version 2.0", "Mozilla Public License 2.0"),
    "Unlicense": ("The Unlicense",),
    "Zlib": ("zlib License",),
}
#: GNU licences: the name in their notices, and the version.
GNU = {
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
    "GPL-1.0": ("GNU General Public License", "1"),
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.0": ("GNU Library General Public License", "2"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
}
CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
#: Phrases that tell whole texts from their near relatives: those needed, and those barred.
DIFFERENCES: dict[str, tuple[tuple[str, ...], tuple[str, ...]]] = {
    "0BSD": (("with or without fee",), ("appear in all copies",)),
    "BSD-2-Clause": (("redistributions in binary form",), ("endorse or promote", "advertising materials")),
    "BSD-3-Clause": (("endorse or promote",), ("advertising materials",)),
    "BSD-4-Clause": (("endorse or promote", "advertising materials"), ()),
    "GPL-3.0": ((), ("remote network interaction",)),
    "ISC": (("appear in all copies",), ()),
    "MIT": (("substantial portions",), ()),
    "MIT-0": (("sublicense",), ("substantial portions",)),
}


def _notices() -> list[Notice]:
    found = []
    for licence, names in NAMES.items():
        found.append(Notice(licence, f"SPDX-License-Identifier: {licence}", (f"Identifier: {licence}",)))
        found += [Notice(licence, f"{verb} under the {name}.", (name,)) for name in names for verb in ("Released", "Licensed")]
        found += [Notice(licence, name, (name,)) for name in names]
    for licence, (name, version) in GNU.items():
        for number in {version, f"{float(version):.1f}"}:
            for stated in (f"{name}, version {number}", f"{name} v{number}"):
                found.append(Notice(licence, f"This work is licensed under the {stated}.", (stated,)))
        kind = "library" if licence.startswith("LGPL") else "program"
        header = (
            f"This {kind} is free software: you can redistribute it and/or modify it under the terms of the {name} as published by "
            f"the Free Software Foundation, either version {version} of the License, or (at your option) any later version."
        )
        found.append(Notice(licence, header, (name, f"version {version} of")))
    for short, name in CREATIVE_COMMONS.items():
        for version, kind in (("3.0", "Unported"), ("4.0", "International")):
            licence = f"CC-{short}-{version}"
            found += [
                Notice(licence, f"SPDX-License-Identifier: {licence}", (licence,)),
                Notice(licence, f"Licensed under CC {short} {version}.", (f"CC {short} {version}",)),
                Notice(licence, f"This work is licensed under a Creative Commons {name} {version} {kind} License.", (f"Commons {name} {version}",)),
            ]
    found += [
        Notice("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007", ("Affero General Public License Version 3",)),
        Notice(
            "Apache-2.0",
            'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
            ("Apache License, Version 2.0",),
        ),
        Notice("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
        Notice(
            "MIT",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
            'files (the "Software"), to deal in the Software without restriction',
            ("to deal in the Software",),
        ),
        Notice("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", ("Public License, v. 2.0",)),
    ]
    for text in sorted(files("pumpline.llm").joinpath("licence_texts").iterdir(), key=lambda path: path.name):
        licence = text.name.removesuffix(".txt")
        found.append(Notice(licence, text.read_text(encoding="utf-8"), *DIFFERENCES.get(licence, ((), ()))))
    return found


NOTICES = tuple(_notices())
