"""Default phrases and templates for the license scanner."""

from __future__ import annotations

# Phrases that identify a license anywhere in a text, mapped to license labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

_GNU_NOTICE = """
    is free software: you can redistribute it and/or modify it under the terms of the GNU {0}
    Public License as published by the Free Software Foundation, either version 3 of the License,
    or (at your option) any later version. This program is distributed in the hope that it will be
    useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or
    FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0} Public License for more details.
"""

_BSD_CONDITIONS = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: Redistributions of source code must retain the
    above copyright notice, this list of conditions and the following disclaimer. Redistributions
    in binary form must reproduce the above copyright notice, this list of conditions and the
    following disclaimer in the documentation and/or other materials provided with the distribution.
"""

_BSD_NO_ENDORSEMENT = """
    Neither the name of the copyright holder nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written
    permission.
"""

_MIT = """
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software
    and associated documentation files (the "Software"), to deal in the Software without
    restriction, including without limitation the rights to use, copy, modify, merge, publish,
    distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
    Software is furnished to do so, subject to the following conditions: The above copyright notice
    and this permission notice shall be included in all copies or substantial portions of the
    Software.
"""

_APACHE = """
    Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
    in compliance with the License. You may obtain a copy of the License at
    http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
    writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
    WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
    specific language governing permissions and limitations under the License.
"""

_MOZILLA = """
    This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy
    of the MPL was not distributed with this file, You can obtain one at
"""

_ISC = """
    Permission to use, copy, modify, and/or distribute this software for any purpose with or without
    fee is hereby granted, provided that the above copyright notice and this permission notice
    appear in all copies.
"""

_UNLICENSE = """
    This is free and unencumbered software released into the public domain. Anyone is free to copy,
    modify, publish, use, compile, sell, or distribute this software, either in source code form or
    as a compiled binary, for any purpose, commercial or non-commercial, and by any means.
"""

# Creative Commons license labels, mapped to the conditions listed in their titles.
_CREATIVE_COMMONS = {
    "cc-by": "Attribution",
    "cc-by-nc": "Attribution-NonCommercial",
    "cc-by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
    "cc-by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "cc-by-nd": "Attribution-NoDerivatives",
    "cc-by-sa": "Attribution-ShareAlike",
}

# (label, text) pairs for the published grants and standard notices of common licenses.
TEMPLATES = (
    ("agpl", _GNU_NOTICE.format("Affero General")),
    ("all-rights-reserved", "All rights reserved"),
    ("apache", _APACHE),
    ("bsd-2-clause", _BSD_CONDITIONS),
    ("bsd-3-clause", _BSD_CONDITIONS + _BSD_NO_ENDORSEMENT),
    *(
        (label, f"Creative Commons {title}")
        for label, title in _CREATIVE_COMMONS.items()
    ),
    *((label, label) for label in _CREATIVE_COMMONS if label != "cc-by"),
    ("cc0", "CC0 1.0 Universal"),
    ("gpl", _GNU_NOTICE.format("General")),
    ("isc", _ISC),
    ("lgpl", _GNU_NOTICE.format("Lesser General")),
    ("mit", _MIT),
    ("mpl", _MOZILLA),
    ("unlicense", _UNLICENSE),
)
