"""Licence notices as they appear in files: the words to align documents with."""

TEMPLATES = {
    "Apache-2.0 reference": "Licensed under the Apache License, Version 2.0.",
    "MIT reference": "Released under the MIT License.",
    "GPL-3.0 reference": "This work is licensed under the GNU General Public License, version 3.",
    "CC-BY-NC-4.0 reference": "Licensed under CC BY-NC 4.0.",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "BSD-2-Clause": """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the
above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
materials provided with the distribution.""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on
an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License.""",
    "GPL-3.0": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your
option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;
without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.""",
}

BSD_THIRD_CLAUSE = """ 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission."""
GPL, GPL_REFERENCE = TEMPLATES["GPL-3.0"], TEMPLATES["GPL-3.0 reference"]
TEMPLATES |= {
    "BSD-3-Clause": TEMPLATES["BSD-2-Clause"] + BSD_THIRD_CLAUSE,
    "GPL-2.0": GPL.replace("version 3", "version 2"),
    "LGPL-3.0": GPL.replace("General", "Lesser General"),
    "LGPL-2.1": GPL.replace("General", "Lesser General").replace("version 3", "version 2.1").replace("program", "library"),
    "AGPL-3.0": GPL.replace("General", "Affero General"),
    "GPL-2.0 reference": GPL_REFERENCE.replace("version 3", "version 2"),
    "LGPL-3.0 reference": GPL_REFERENCE.replace("General", "Lesser General"),
    "LGPL-2.1 reference": GPL_REFERENCE.replace("General", "Lesser General").replace("version 3", "version 2.1"),
    "AGPL-3.0 reference": GPL_REFERENCE.replace("General", "Affero General"),
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "MPL-2.0 reference": "Mozilla Public License Version 2.0",
    "Unlicense": """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any
purpose, commercial or non-commercial, and by any means.""",
    "CC0-1.0 reference": "Licensed under CC0 1.0.",
}

#: What tells a licence from similar ones: words that a notice must have.
KEY_WORDS = {
    "Apache-2.0": "apache 2.0",
    "Apache-2.0 reference": "apache 2.0",
    "MIT reference": "mit",
    "BSD-3-Clause": "endorse",
    "GPL-3.0": "general 3",
    "GPL-3.0 reference": "general 3",
    "GPL-2.0": "general 2",
    "GPL-2.0 reference": "general 2",
    "LGPL-3.0": "lesser 3",
    "LGPL-3.0 reference": "lesser 3",
    "LGPL-2.1": "lesser 2.1",
    "LGPL-2.1 reference": "lesser 2.1",
    "AGPL-3.0": "affero 3",
    "AGPL-3.0 reference": "affero 3",
    "MPL-2.0": "mozilla 2.0",
    "MPL-2.0 reference": "mozilla 2.0",
    "Unlicense": "unencumbered",
    "CC0-1.0 reference": "cc0 1.0",
}

#: The Creative Commons family, in short and by its full name.
for short, full in {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
                    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}.items():
    name = f"CC-{short}-4.0"
    TEMPLATES |= {f"{name} reference": f"Licensed under CC {short} 4.0.",
                  name: f"This work is licensed under a Creative Commons {full} 4.0 International License."}
    KEY_WORDS |= {f"{name} reference": f"{short} 4.0".lower(), name: f"{full} 4.0".lower()}
