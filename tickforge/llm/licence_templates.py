"""Licence notices and texts by SPDX identifier, as files usually carry them."""

_BSD_OPENING = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"
_BSD_SOURCE = "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer."
_BSD_BINARY = (
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
    "in the documentation and/or other materials provided with the distribution."
)
_BSD_NAMES = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived "
    "from this software without specific prior written permission."
)



def _gnu_header(licence: str, version: str, work: str = "This program") -> str:
    """The first paragraph of the header that the GNU licences ask for."""
    return (f"{work} is free software: you can redistribute it and/or modify it under the terms of the GNU {licence} as published by "
            f"the Free Software Foundation, either version {version} of the License, or (at your option) any later version.")


# The wording of common licence notices, the titles of licences, and the paragraphs of short licence texts.
TEMPLATES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. "
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Apache License Version 2.0, January 2004",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements. See the NOTICE file distributed "
        "with this work for additional information regarding copyright ownership. The ASF licenses this file to You under the Apache License, "
        "Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at",
    ],
    "MIT": [
        "Released under the MIT License",
        "Licensed under the MIT license",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, "
        "to deal in the Software without restriction",
        "MIT License",
        "The MIT License (MIT)",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
        "(the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
        "subject to the following conditions:",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    ],
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause License", "Use of this source code is governed by a BSD-style license",
        "BSD 3-Clause License", _BSD_NAMES, " ".join((_BSD_OPENING, _BSD_SOURCE, _BSD_BINARY, _BSD_NAMES))],
    "BSD-2-Clause": ["Licensed under the BSD 2-Clause License", "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "BSD 2-Clause License", _BSD_OPENING, _BSD_SOURCE, _BSD_BINARY, " ".join((_BSD_OPENING, _BSD_SOURCE, _BSD_BINARY))],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
        _gnu_header("General Public License", "2")],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
        _gnu_header("General Public License", "3")],
    "LGPL-2.1": ["Licensed under the GNU Lesser General Public License, version 2.1", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999",
        _gnu_header("Lesser General Public License", "2.1", "This library")],
    "LGPL-3.0": ["Licensed under the GNU Lesser General Public License, version 3", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
        _gnu_header("Lesser General Public License", "3")],
    "AGPL-3.0": ["Licensed under the GNU Affero General Public License, version 3", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
        _gnu_header("Affero General Public License", "3")],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "Mozilla Public License Version 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this "
        "file, You can obtain one at https://mozilla.org/MPL/2.0/."],
    "ISC": ["Licensed under the ISC License", "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted",
        "ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies."],
    "Unlicense": ["This is free and unencumbered software released into the public domain"],
    "CC0-1.0": ["Licensed under CC0 1.0", "Dedicated to the public domain under CC0 1.0 Universal", "CC0 1.0 Universal"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License", "Creative Commons Attribution 4.0 International Public License"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
        "Creative Commons Attribution-ShareAlike 4.0 International Public License"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
        "Creative Commons Attribution-NonCommercial 4.0 International Public License"],
    "LicenseRef-Proprietary": ["All rights reserved", "Copyright. All rights reserved. Confidential and proprietary"],
}

for _name, _notices in TEMPLATES.items():
    if not _name.startswith("LicenseRef"):
        # GNU licences are also tagged with the versions that they allow.
        _notices += [f"SPDX-License-Identifier: {_name}{suffix}" for suffix in (("", "-only", "-or-later") if "GPL" in _name else ("",))]

# Notices that count only where none of the others is found: those that stand beside other
# licences, and those whose whole wording is part of a longer licence.
YIELDS_TO = {"BSD-2-Clause": {"BSD-3-Clause"}, "LicenseRef-Proprietary": set(TEMPLATES) - {"LicenseRef-Proprietary"}}
