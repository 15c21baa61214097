from tests.llm.corpus import ODD, documents
from tradelens.llm import licences

APACHE = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and
limitations under the License."""


def test_sentences_and_ordered_rules(spark):
    rows = [(10, APACHE), (11, "No full stop before this line\nReleased under the MIT License. More text."),
            (12, "### Licensed under CC BY-NC 4.0. And (c) Licensed under CC BY 3.0."), (13, "All rights reserved."),
            (14, "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. Next."),
            (15, "Licensed under the Apache License, Version 2.0. This work is licensed under the GNU General Public License, version 3."),
            (16, "The licence of the driver was released.")] + ODD
    result = licences.licences(documents(spark, rows)).collect()
    assert len(result) == len(rows)
    found = {r.doc_id: (r.licences, r.n_sentences, r.unexplained) for r in result}
    assert found[10] == ("Apache-2.0", 5, "")
    assert found[11] == ("MIT", 1, "")
    assert found[12][0] == "CC-BY-NC-4.0"
    assert found[13] == ("", 1, "AllRights")
    assert found[14] == ("MPL-2.0", 1, "")
    assert found[15] == ("Apache-2.0,GPL-3", 2, "")
    assert all(found[i] == ("", 0, "") for i, _ in ODD + [(16, "")])
    assert licences.licences(documents(spark, [])).count() == 0


GNU = """Copyright (C) 2020 A. Author

This {work} is free software{a} you can redistribute it and/or modify
it under the terms of the GNU {kind}General Public License as published by
the Free Software Foundation{b} {version}.

This {work} is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU {kind}General Public License for more details.

You should have received a copy of the GNU {kind}General Public License
along with this {work}.  If not, see <https://www.gnu.org/licenses/>."""


def test_gnu_notices(spark):
    later = "either version {} of the License, or\n(at your option) any later version"
    forms = {
        "GPL-2-or-later": ("program", "", ";;", later.format(2)), "GPL-3-or-later": ("program", "", ":,", later.format(3)),
        "LGPL-2.1-or-later": ("library", "Lesser ", ";;", later.format("2.1")), "LGPL-3-or-later": ("program", "Lesser ", ":,", later.format(3)),
        "GPL-2-only": ("program", "", ";;", "version 2 of the License"), "GPL-3-only": ("program", "", ":,", "version 3 of the License"),
        "LGPL-2.1-only": ("library", "Lesser ", ";;", "version 2.1 of the License"), "LGPL-2-or-later": ("library", "Library ", ";;", later.format(2))}
    texts = [GNU.format(work=work, kind=kind, a=a, b=b, version=version) for work, kind, (a, b), version in forms.values()]
    commented = ["/*\n" + "\n".join(f" * {line}" for line in text.split("\n")) + "\n */" for text in texts]
    found = {r.doc_id: (r.licences, r.unexplained) for r in licences.licences(documents(spark, list(enumerate(texts + commented)))).collect()}
    assert [found[i] for i in range(len(found))] == [(name, "") for name in forms] * 2


# The wording of the BSD licences; the holders' names are made up for the test.
BSD = """Copyright (c) 2020, Example

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.

{}THIS SOFTWARE IS PROVIDED BY {} "AS IS"
AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL {} BE LIABLE
FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION)."""
NAMES = """3. Neither the name of {} nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.

"""
ADVERTISING = """3. All advertising materials mentioning features or use of this software must
   display the following acknowledgement: This product includes software.

"""


def test_bsd_licences_with_any_holder(spark):
    holders = ["the copyright holder", "Example University", "the <organization>", "A. Author, Inc."]
    texts = {"BSD-2-Clause": [BSD.format("", h, h) for h in holders], "BSD-3-Clause": [BSD.format(NAMES.format(h), h, h) for h in holders],
             "BSD-4-Clause": [BSD.format(ADVERTISING + NAMES.format(h), h, h) for h in holders],
             # A further condition in unknown words: none of the known licences.
             "": [BSD.format("3. Nobody may use our names to endorse or promote anything at all.\n\n", "US", "US")]}
    rows = [(name, text) for name, all_of in texts.items() for text in all_of]
    found = {r.doc_id: r.licences for r in licences.licences(documents(spark, [(i, text) for i, (_, text) in enumerate(rows)])).collect()}
    assert [found[i] for i in range(len(rows))] == [name for name, _ in rows]


def test_declared_names_and_references(spark):
    affero = GNU.format(work="program", kind="Affero ", a=":", b=",", version="either version 3 of the License, or\n(at your option) any later version")
    forms = {
        "// SPDX-License-Identifier: MIT\n#include <a.h>": "MIT", "# SPDX-License-Identifier: Apache-2.0 OR MIT": "Apache-2.0 OR MIT",
        "This project is licensed under the MIT License - see the [LICENSE](LICENSE) file for details.": "MIT", "Licensed under the MIT License.": "MIT",
        "This work is licensed under the GNU Lesser General Public License, version 3.": "LGPL-3", affero: "AGPL-3-or-later",
        "Distributed under the Boost Software License, Version 1.0.": "BSL-1.0", "See the license of the tool.": ""}
    found = {r.doc_id: r.licences for r in licences.licences(documents(spark, list(enumerate(forms)))).collect()}
    assert [found[i] for i in range(len(forms))] == list(forms.values())
