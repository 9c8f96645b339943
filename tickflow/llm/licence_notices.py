"""Licence notices and sentences on licensing, from which the licence classifier learns."""

from __future__ import annotations

_AS_IS = "THE SOFTWARE IS PROVIDED \"AS IS\""
#: Paragraphs of each family's licence text, or of the notice that its authors ask for where the licence itself is long.
TEXTS = {
    "Apache": [
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License.",
    ],
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
        _AS_IS + ", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
        "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED.",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
    ],
    "GPL": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "You should have received a copy of the GNU General Public License along with this program. If not, see https://www.gnu.org/licenses/.",
    ],
    "LGPL": [
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
        "You should have received a copy of the GNU Lesser General Public License along with this library; if not, write to the Free Software Foundation.",
    ],
    "AGPL": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "You should have received a copy of the GNU Affero General Public License along with this program. If not, see https://www.gnu.org/licenses/.",
    ],
    "MPL": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."],
    "Creative Commons": [
        "This work is licensed under a Creative Commons Attribution 4.0 International License. To view a copy of this license, visit http://creativecommons.org/licenses/by/4.0/ or send a letter to Creative Commons.",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
        _AS_IS + " AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS.",
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain.",
        "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means.",
    ],
    "zlib": [
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software.",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:",
    ],
    "Boost": ["Distributed under the Boost Software License, Version 1.0. (See accompanying file LICENSE_1_0.txt or copy at https://www.boost.org/LICENSE_1_0.txt)"],
    "Eclipse": ["This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/"],
}
#: What short notices call the licences of each family.
NAMES = {
    "Apache": ["Apache License", "Apache License, Version 2.0", "Apache 2.0 license", "Apache-2.0"],
    "MIT": ["MIT", "MIT License", "MIT/X11 license"],
    "BSD": ["BSD License", "BSD 2-Clause License", "BSD-3-Clause", "BSD"],
    "GPL": ["GPL", "GPLv2", "GPL-3.0-or-later", "GNU GPL", "GNU General Public License, version 3"],
    "LGPL": ["LGPL", "LGPLv3", "LGPL-2.1", "GNU Lesser General Public License"],
    "AGPL": ["AGPL", "AGPLv3", "AGPL-3.0", "GNU Affero General Public License"],
    "MPL": ["MPL", "MPL 2.0", "Mozilla Public License 2.0"],
    "Creative Commons": ["CC BY 4.0", "CC BY-SA 4.0", "CC BY-NC 4.0", "CC0 1.0", "Creative Commons Attribution license"],
    "ISC": ["ISC", "ISC License"],
    "Unlicense": ["Unlicense", "The Unlicense"],
    "zlib": ["zlib", "zlib License"],
    "Boost": ["BSL-1.0", "Boost Software License"],
    "Eclipse": ["EPL", "EPL-2.0", "Eclipse Public License"],
}
#: How a text names each family's licences: a short notice counts only if it does.
NAMED = {
    "Apache": r"\bApache\b", "MIT": r"\bMIT\b", "BSD": r"\bBSD\b", "GPL": r"\bGPL|General Public Licen[sc]e", "LGPL": r"\bLGPL|Lesser General Public", "AGPL": r"\bAGPL|Affero General Public",
    "MPL": r"\bMPL\b|Mozilla Public", "Creative Commons": r"Creative Commons|\bCC0|\bCC[ -]BY", "ISC": r"\bISC\b", "Unlicense": r"\b(?i:unlicense)\b", "zlib": r"\b(?i:zlib)\b",
    "Boost": r"\bBoost Software|\bBSL\b", "Eclipse": r"Eclipse Public|\bEPL\b",
}
#: Licences of no family above, made up: notices with them have an unknown family.
STRANGE = ["Harbour Public License", "Acme Source License 1.2", "company's commercial licence", "Open Meadow License v3", "vendor licence agreement", "Northwind Community License"]
#: Ways to put something under a licence. Every fourth is held out of the fit to tell how sure the classifier must be.
GRANTS = [
    "{}", "License: {}", "SPDX-License-Identifier: {}", "Released under {}.", "Licensed under {}.", "Licensed under the {}.", "Released under the {}.", "Distributed under the terms of the {}.",
    "This project is licensed under the {}.", "This work is licensed under the {}.", "You can use it under the {}.", "The code is available under the {}.",
    "This software is made available under the {}; see the file LICENSE.", "You may redistribute and modify it under the terms of the {}.", "All files here are covered by the {}.", "The library is published under the {}.",
    "Copyright 2019 the authors, released under the {}.", "It is free software, licensed under the {} or any later version.", "Use of this code is governed by the {}.", "The source is offered under the {}.",
    "See LICENSE for the {}.", "Dual licensed under the {} and a commercial license.", "You may copy this under the {}.", "Our data set is shared under the {}.",
    "The contents of this file are subject to the {}.", "Subject to the {}", "under {}", "Code: {}",
]
#: Ways to speak of a licence without granting anything. Every fourth is held out.
MENTIONS = [
    "The {} is popular.", "She wrote a long book on the {}.", "Many firms prefer the {} to others.", "What does the {} say about patents?",
    "The history of the {} began at a university.", "Lawyers discussed the {} in court.", "The {} was first published years ago.", "He compared the {} with older ones.",
    "Students learn about the {} in school.", "Some people dislike the {}.", "A talk on the {} will be held on Monday.", "The {} is shorter than most.",
    "Critics say that the {} is hard to read.", "The article explains how the {} came about.", "We never used the {}.", "Few judges have heard of the {}.",
]
#: Who needs, lost or was refused which permission: sentences on licences that have nothing to do with software.
PEOPLE = ["The driver", "Her brother", "A fisherman", "The shop", "Every pilot", "The museum", "Nobody", "The band"]
DEEDS = ["lost the", "asked for a", "has no", "needs a new", "was refused the", "must renew the", "was granted a", "paid for the"]
PERMITS = ["driving licence", "fishing licence", "licence to sell wine", "permission to enter the building", "license to fly", "permission to leave", "copyright of the song", "licence to show the film"]
#: What gets a licence and how, and who speaks of one and how: more sentences on both sides.
THINGS = ["The game", "This tool", "My code", "Our slides", "The compiler", "All data"]
WAYS = ["is open source under the {}.", "uses the {}.", "was placed under the {}", "is free under the {}.", "comes with the {}.", "ships with a {}"]
WRITERS = ["A lawyer", "Our teacher", "The paper", "Few people", "The conference", "A student"]
THOUGHTS = ["criticised the {}.", "explained the {}", "wrote about the {}.", "forgot the {}.", "voted on the {}.", "admires the {}"]
