"""Reference phrases and notice templates for license detection."""

# License names, mapped to the label reported for each occurrence.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# Maps each variant to its base license. A variant's notice contains nearly all of the base's words.
VARIANTS = {
    "agpl": "gpl",
    "lgpl": "gpl",
    "cc-by-nc": "cc-by",
    "cc-by-nd": "cc-by",
    "cc-by-sa": "cc-by",
}

# Labels that are prefixes of SPDX identifiers.
_SPDX_IDS = (
    "agpl",
    "apache",
    "bsd",
    "cc0",
    "gpl",
    "isc",
    "lgpl",
    "mit",
    "mpl",
    "unlicense",
)

# (label, text) pairs for common one-line statements and sentences from the standard notices.
NOTICES = (
    ("agpl", "Licensed under the GNU Affero General Public License"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    (
        "apache",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license "
        "agreements.",
    ),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    (
        "cc-by",
        "This work is licensed under a Creative Commons Attribution International License",
    ),
    ("cc-by-nc", "Licensed under CC BY-NC"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    ("cc-by-nd", "Licensed under CC BY-ND"),
    ("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    ("cc-by-sa", "Licensed under CC BY-SA"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    ("cc0", "CC0 1.0 Universal Public Domain Dedication"),
    ("gpl", "Licensed under the GNU General Public License"),
    (
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation, either "
        "version 3 of the License, or (at your option) any later version.",
    ),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    ("lgpl", "Under the terms of the GNU Lesser General Public License"),
    ("mit", "Released under the MIT License"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
    ),
    (
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    ("proprietary", "All rights reserved"),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    # Short forms.
    ("agpl", "GNU Affero General Public License"),
    ("cc-by", "CC BY 3.0"),
    ("cc-by", "CC BY 4.0"),
    ("cc-by-nc", "CC BY-NC"),
    ("cc-by-nd", "CC BY-ND"),
    ("cc-by-sa", "CC BY-SA"),
    ("lgpl", "GNU Lesser General Public License"),
    *((label, f"SPDX-License-Identifier: {label}") for label in _SPDX_IDS),
    # Conditions and disclaimers are split up because the longest template sets the block size.
    # MIT and the Unlicense share a disclaimer, so only the clause that differs is listed.
    (
        "apache",
        "See the NOTICE file distributed with this work for additional information regarding "
        "copyright ownership. The ASF licenses this file to you",
    ),
    (
        "apache",
        "you may not use this file except in compliance with the License. You may obtain a copy "
        "of the License at",
    ),
    (
        "apache",
        "Unless required by applicable law or agreed to in writing, software distributed under "
        'the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY '
        "KIND, either express or implied.",
    ),
    (
        "apache",
        "See the License for the specific language governing permissions and limitations under "
        "the License.",
    ),
    (
        "bsd",
        "Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer.",
    ),
    (
        "bsd",
        "Redistributions in binary form must reproduce the above copyright notice, this list of "
        "conditions and the following disclaimer in the documentation and/or other materials "
        "provided with the distribution.",
    ),
    (
        "bsd",
        "nor the names of its contributors may be used to endorse or promote products derived "
        "from this software without specific prior written permission.",
    ),
    (
        "bsd",
        'and contributors "as is" and any express or implied warranties, including, but not '
        "limited to, the implied warranties of merchantability and fitness for a particular "
        "purpose are disclaimed.",
    ),
    (
        "bsd",
        "or contributors be liable for any direct, indirect, incidental, special, exemplary, or "
        "consequential damages (including, but not limited to, procurement of substitute goods or "
        "services; loss of use, data, or profits; or business interruption)",
    ),
    (
        "bsd",
        "however caused and on any theory of liability, whether in contract, strict liability, or "
        "tort (including negligence or otherwise) arising in any way out of the use of this "
        "software, even if advised of the possibility of such damage.",
    ),
    (
        "gpl",
        "This program is distributed in the hope that it will be useful, but WITHOUT ANY "
        "WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A "
        "PARTICULAR PURPOSE.",
    ),
    (
        "isc",
        'The software is provided "as is" and the author disclaims all warranties with regard to '
        "this software including all implied warranties of merchantability and fitness.",
    ),
    (
        "isc",
        "In no event shall the author be liable for any special, direct, indirect, or "
        "consequential damages or any damages whatsoever resulting from loss of use, data or "
        "profits,",
    ),
    (
        "isc",
        "whether in an action of contract, negligence or other tortious action, arising out of or "
        "in connection with the use or performance of this software.",
    ),
    (
        "mit",
        "including without limitation the rights to use, copy, modify, merge, publish, "
        "distribute, sublicense, and/or sell copies of the Software, and to permit persons to "
        "whom the Software is furnished to do so, subject to the following conditions:",
    ),
    (
        "mit",
        "The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software.",
    ),
    ("mit", "authors or copyright holders be liable for any claim"),
    (
        "mpl",
        "If a copy of the MPL was not distributed with this file, You can obtain one at "
        "https://mozilla.org/MPL/2.0/.",
    ),
    (
        "unlicense",
        "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this "
        "software, either in source code form or as a compiled binary, for any purpose, "
        "commercial or non-commercial, and by any means.",
    ),
    (
        "unlicense",
        "In jurisdictions that recognize copyright laws, the author or authors of this software "
        "dedicate any and all copyright interest in the software to the public domain.",
    ),
    (
        "unlicense",
        "We make this dedication for the benefit of the public at large and to the detriment of "
        "our heirs and successors.",
    ),
    (
        "unlicense",
        "We intend this dedication to be an overt act of relinquishment in perpetuity of all "
        "present and future rights to this software under copyright law.",
    ),
)
