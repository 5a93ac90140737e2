"""Notices of common licences. Words in square brackets tell a licence and its version from others: they must
stand in a document just so, while other words of a notice may be changed or missing."""

from __future__ import annotations

FORMS = ("Licensed under the [{}]", "Released under the [{}]", "This work is licensed under the [{}]",
         "Distributed under the terms of the [{}]", "SPDX-License-Identifier: [{}]")

GRANT_MIT = ("[Permission is hereby granted, free of charge, to any person] obtaining a copy of this software and associated "
             "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the "
             "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software")
GRANT_ISC = ("[Permission to use, copy, modify], and/or distribute this software for any purpose with or without fee is hereby "
             "granted")
BSD_HEAD = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"
BSD_SOURCE = "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer."
BSD_BINARY = ("Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following "
              "disclaimer in the documentation and/or other materials")
BSD_TWO = f"{BSD_HEAD}: 1. {BSD_SOURCE} 2. {BSD_BINARY}"
ENDORSE = "[used to endorse or promote products derived from this software] without specific prior written permission."
ADVERTISE = "[All advertising materials mentioning features or use of this software] must display the following acknowledgement"

# names by which a notice may call the licence
NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0"],
    "Apache-1.1": ["Apache License, Version 1.1", "Apache Software License, Version 1.1", "Apache 1.1"],
    "MIT": ["MIT License", "Expat License", "MIT"],
    "MIT-0": ["MIT No Attribution License", "MIT-0"],
    "ISC": ["ISC License", "ISC"],
    "0BSD": ["Zero-Clause BSD License", "0BSD"],
    "BSD-2-Clause": ["BSD 2-Clause", "2-Clause BSD", "Two-Clause BSD", "Simplified BSD License", "FreeBSD License"],
    "BSD-3-Clause": ["BSD 3-Clause", "3-Clause BSD", "Three-Clause BSD", "New BSD License", "Modified BSD License", "Revised BSD License"],
    "BSD-4-Clause": ["BSD 4-Clause", "4-Clause BSD", "Original BSD License"],
    "MPL-1.1": ["Mozilla Public License, version 1.1", "Mozilla Public License 1.1", "MPL 1.1", "MPL version 1.1"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "MPL 2.0", "MPL version 2.0"],
    "EPL-1.0": ["Eclipse Public License, version 1.0", "Eclipse Public License 1.0", "EPL 1.0", "EPL version 1.0"],
    "EPL-2.0": ["Eclipse Public License, version 2.0", "Eclipse Public License 2.0", "EPL 2.0", "EPL version 2.0"],
    "BSL-1.0": ["Boost Software License, Version 1.0", "Boost Software License 1.0", "BSL 1.0"],
    "Zlib": ["zlib License", "Zlib"],
    "Unlicense": ["Unlicense"],
    "CC0-1.0": ["CC0", "Creative Commons Zero", "Creative Commons CC0"],
}

TEMPLATES = {
    "Apache-2.0": [
        "Licensed under the [Apache License, Version 2.0] (the \"License\"); you may not use this file except in compliance with the "
        "License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "[Apache License Version 2.0], January 2004",
    ],
    "MIT": [GRANT_MIT, f"{GRANT_MIT}, and to permit persons to whom the Software is furnished to do so, subject to the following conditions"],
    "MIT-0": [f"{GRANT_MIT}, and to permit persons to whom the Software is furnished [to do so. The software is provided] \"as is\""],
    "ISC": [f"{GRANT_ISC}, [provided that the above copyright notice] and this permission notice appear in all copies."],
    "0BSD": [f"{GRANT_ISC}. [The software is provided \"as is\"] and the author disclaims all warranties"],
    # the opening words are shared by all BSD licences; alone they do not tell which
    "BSD": [f"[Redistribution and use in source and binary forms]{BSD_HEAD[49:]}"],
    "BSD-2-Clause": [f"{BSD_TWO} [provided with the distribution. This software is provided] by the copyright holders and contributors"],
    "BSD-3-Clause": [
        f"{BSD_TWO} provided with the distribution. 3. Neither the name of the copyright holder nor the names of its contributors may be {ENDORSE}",
    ],
    "BSD-4-Clause": [f"{BSD_TWO} provided with the distribution. 3. {ADVERTISE}"],
    "MPL-1.1": ["The contents of this file are subject to the [Mozilla Public License Version 1.1] (the \"License\"); you may not use "
                "this file except in compliance with the License."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the [Mozilla Public License, v. 2.0]."],
    "BSL-1.0": ["[Permission is hereby granted, free of charge, to any person or organization] obtaining a copy of the software and "
                "accompanying documentation covered by this license"],
    "Zlib": ["This software is provided 'as-is', without any express or implied warranty. [In no event will the authors be held liable] "
             "for any damages arising from the use of this software."],
    "Unlicense": ["This is [free and unencumbered software] released into the public domain."],
    "CC0-1.0": ["To the extent possible under law, the author has [waived all copyright and related or neighboring rights] to this work."],
}

for _version in ("1.0", "2.0"):
    TEMPLATES[f"EPL-{_version}"] = [
        "This program and the accompanying materials are made available under the terms of the "
        f"[Eclipse Public License v{_version}] which accompanies this distribution"]

for _short, _title, _version, _date in (
        ("GPL", "General", "1", "February 1989"), ("GPL", "General", "2", "June 1991"), ("GPL", "General", "3", "29 June 2007"),
        ("LGPL", "Library General", "2", "June 1991"), ("LGPL", "Lesser General", "2.1", "February 1999"),
        ("LGPL", "Lesser General", "3", "29 June 2007"), ("AGPL", "Affero General", "3", "19 November 2007")):
    _name, _terms = f"{_short}-{float(_version)}", "you can redistribute it and/or modify it under the terms of the"
    _full = f"GNU {_title} Public License"
    TEMPLATES[_name] = [
        f"This program is free software: {_terms} [{_full}] as published by the Free Software Foundation, either [version {_version}] "
        "of the License, or (at your option) any later version.",
        f"This program is free software: {_terms} [{_full}] as published by the Free Software Foundation, [version {_version}].",
        f"This program is free software: {_terms} [{_full} version {_version}] as published by the Free Software Foundation.",
        f"[{_full} Version {_version}], {_date}",
    ]
    NAMES[_name] = [f"{x}{v}{_version}" for x in (_full, f"GNU {_short}", _short) for v in (" version ", " ")]

for _short, _title in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
                       ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                       ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")):
    for _version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
        TEMPLATES[f"CC-{_short}-{_version}"] = [
            f"Licensed under [CC {_short} {_version}].",
            f"This work is licensed under a [Creative Commons {_title} {_version}] International License."]
        NAMES[f"CC-{_short}-{_version}"] = [f"CC {_short} {_version}", f"Creative Commons {_title} {_version}",
                                            f"Creative Commons {_title} License, version {_version}"]

for _name, _names in NAMES.items():
    TEMPLATES.setdefault(_name, []).extend(form.format(x) for x in _names for form in FORMS)
