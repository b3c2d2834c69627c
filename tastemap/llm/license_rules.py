"""Signature rules for licence texts, tags and notices.

A rule is a line ``label | kind | keyword | pattern``.  Patterns run over lower-case words parted by
single spaces, so "Version 2.0" reads ``version 2 0``.  The keyword is part of every match; a rule is
tried only on texts that have it.  Rules stand in order of priority: exact versions before families,
and whole texts and tags before bare names.
"""

from __future__ import annotations

import re
from typing import NamedTuple

# How sure each kind of evidence makes a licence.
CERTAINTY = {"text": 1.0, "tag": 0.95, "notice": 0.9, "link": 0.85, "name": 0.7, "hint": 0.4}

# Found at every place, whatever else is found there.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

RULES = r"""
agpl-3.0-or-later | tag | spdx license identifier agpl | spdx license identifier agpl 3 0 or later
agpl-3.0-only | tag | spdx license identifier agpl | spdx license identifier agpl 3 0( only)?
agpl-3.0-or-later | notice | affero general public license | affero general public license as published by the free software foundation either version 3 of the license or at your option any later version
agpl-3.0 | text | affero general public license | gnu affero general public license version 3 19 november 2007
agpl-3.0 | link | licenses agpl 3 0 | (www )?gnu org licenses agpl 3 0
agpl-3.0 | name | affero | (gnu )?affero (general public license|gpl) (version |v ?)3( 0)?
agpl-1.0 | text | affero general public license | affero general public license version 1 march 2002
agpl | name | affero | (gnu )?affero (general public license|gpl)
agpl-3.0 | name | agpl | agpl ?v?3( 0)?
lgpl-2.0-or-later | tag | spdx license identifier lgpl | spdx license identifier lgpl 2 0 or later
lgpl-2.1-or-later | tag | spdx license identifier lgpl | spdx license identifier lgpl 2 1 or later
lgpl-3.0-or-later | tag | spdx license identifier lgpl | spdx license identifier lgpl 3 0 or later
lgpl-2.0-only | tag | spdx license identifier lgpl | spdx license identifier lgpl 2 0( only)?
lgpl-2.1-only | tag | spdx license identifier lgpl | spdx license identifier lgpl 2 1( only)?
lgpl-3.0-only | tag | spdx license identifier lgpl | spdx license identifier lgpl 3 0( only)?
lgpl-2.0-or-later | notice | general public license | gnu library general public license as published by the free software foundation either version 2 of the license or at your option any later version
lgpl-2.1-or-later | notice | lesser general public license | gnu lesser general public license as published by the free software foundation either version 2 1 of the license or at your option any later version
lgpl-3.0-or-later | notice | lesser general public license | gnu lesser general public license as published by the free software foundation either version 3 of the license or at your option any later version
lgpl-2.0 | text | library general public license | gnu library general public license version 2 june 1991
lgpl-2.1 | text | lesser general public license | gnu lesser general public license version 2 1 february 1999
lgpl-3.0 | text | lesser general public license | gnu lesser general public license version 3 29 june 2007
lgpl-2.1 | link | licenses old licenses lgpl | (www )?gnu org licenses old licenses lgpl 2 1
lgpl-3.0 | link | licenses lgpl 3 0 | (www )?gnu org licenses lgpl 3 0
lgpl-2.1 | name | lesser general public license | (gnu )?lesser general public license (version |v ?)2 1
lgpl-3.0 | name | lesser general public license | (gnu )?lesser general public license (version |v ?)3( 0)?
lgpl | name | lesser general public license | (gnu )?lesser general public license
lgpl | name | library general public license | (gnu )?library general public license
lgpl-2.1 | name | lgpl | lgpl ?v?2 1
lgpl-3.0 | name | lgpl | lgpl ?v?3( 0)?
gpl-2.0-with-classpath-exception | tag | classpath exception | gpl 2 0( only| or later)? with classpath exception( 2 0)?
gpl-2.0-with-classpath-exception | notice | classpath exception | subject to the classpath exception as provided
gpl-2.0-with-linux-syscall-note | tag | linux syscall note | gpl 2 0( only| or later)? with linux syscall note
gpl-3.0-with-gcc-exception | tag | gcc exception | gpl 3 0( only| or later)? with gcc exception( 3 1)?
gpl-with-font-exception | notice | font exception | (gpl|general public license) with (the )?font exception
gpl-with-autoconf-exception | tag | autoconf exception | gpl [23] 0( only| or later)? with autoconf exception( [23] 0)?
gpl-with-bison-exception | tag | bison exception | gpl [23] 0( only| or later)? with bison exception( 2 2)?
gpl-1.0-or-later | tag | spdx license identifier gpl | spdx license identifier gpl 1 0 or later
gpl-2.0-or-later | tag | spdx license identifier gpl | spdx license identifier gpl 2 0 or later
gpl-3.0-or-later | tag | spdx license identifier gpl | spdx license identifier gpl 3 0 or later
gpl-1.0-only | tag | spdx license identifier gpl | spdx license identifier gpl 1 0( only)?
gpl-2.0-only | tag | spdx license identifier gpl | spdx license identifier gpl 2 0( only)?
gpl-3.0-only | tag | spdx license identifier gpl | spdx license identifier gpl 3 0( only)?
gpl-2.0-or-later | notice | general public license | gnu general public license as published by the free software foundation either version 2 of the license or at your option any later version
gpl-3.0-or-later | notice | general public license | gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version
gpl-2.0-only | notice | general public license | gnu general public license version 2 (only )?as published by the free software foundation
gpl-3.0-only | notice | general public license | gnu general public license version 3 (only )?as published by the free software foundation
gpl-1.0 | text | general public license | gnu general public license version 1 february 1989
gpl-2.0 | text | general public license | gnu general public license version 2 june 1991
gpl-3.0 | text | general public license | gnu general public license version 3 29 june 2007
gpl-2.0 | link | licenses old licenses gpl | (www )?gnu org licenses old licenses gpl 2 0
gpl-3.0 | link | licenses gpl 3 0 | (www )?gnu org licenses gpl 3 0
gpl-2.0 | name | general public license | (gnu )?general public license (version |v ?)2( 0)?
gpl-3.0 | name | general public license | (gnu )?general public license (version |v ?)3( 0)?
gpl | link | licenses gpl | (www )?gnu org licenses gpl( html| txt)?
gpl-2.0 | name | gpl | (gnu )?gpl ?(version |v)2( 0)?
gpl-3.0 | name | gpl | (gnu )?gpl ?(version |v)3( 0)?
gpl | name | gnu gpl | gnu gpl
gpl | hint | under the gpl | (released|licensed|distributed|available) under the gpl
gfdl-1.1 | text | free documentation license | gnu free documentation license version 1 1 march 2000
gfdl-1.2 | text | free documentation license | gnu free documentation license version 1 2 november 2002
gfdl-1.3 | text | free documentation license | gnu free documentation license version 1 3 3 november 2008
gfdl-1.3-or-later | notice | free documentation license | gnu free documentation license version 1 3 or any later version
gfdl-1.2-or-later | notice | free documentation license | gnu free documentation license version 1 2 or any later version
gfdl | name | free documentation license | (gnu )?free documentation license
apache-2.0 | tag | spdx license identifier apache | spdx license identifier apache 2 0
apache-1.1 | tag | spdx license identifier apache | spdx license identifier apache 1 1
apache-2.0 | notice | licensed under the apache license | licensed under the apache license version 2 0( the license)?( you may not use this file except in compliance with the license)?
apache-2.0 | text | apache license | apache license version 2 0 january 2004
apache-1.1 | text | apache software license | (the )?apache software license version 1 1
apache-1.0 | text | apache group | this product includes software developed by the apache group for use in the apache http server project
apache-2.0 | link | apache org licenses | (www )?apache org licenses license 2 0
apache-2.0 | name | apache | apache (software )?license (version |v ?)?2( 0)?
apache-2.0 | name | apache 2 0 | apache 2 0( license)?
apache | name | apache software license | apache software license
mit-0 | tag | spdx license identifier mit | spdx license identifier mit 0
mit | tag | spdx license identifier mit | spdx license identifier mit
mit-0 | name | mit no attribution | mit no attribution( license)?
mit | text | permission is hereby granted free of charge | permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction
mit | text | the above copyright notice and this permission notice | the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software
mit | link | opensource org licenses mit | (www )?opensource org licenses mit( license)?( php| html)?
mit | notice | mit license | (released|licensed|distributed|available|published) under the( terms of the)? mit license
mit | name | expat license | expat license
x11 | name | x11 license | (mit )?x11 license
isc | tag | spdx license identifier isc | spdx license identifier isc
isc | text | permission to use copy modify and or distribute | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice
0bsd | tag | spdx license identifier 0bsd | spdx license identifier 0bsd
0bsd | text | permission to use copy modify and or distribute | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted the software is provided
isc | name | isc license | isc license
hpnd | text | permission to use copy modify and distribute this software | permission to use copy modify and distribute this software and its documentation for any purpose( and)? without fee is hereby granted
bsd-2-clause | tag | spdx license identifier bsd | spdx license identifier bsd 2 clause
bsd-3-clause-clear | tag | spdx license identifier bsd | spdx license identifier bsd 3 clause clear
bsd-3-clause | tag | spdx license identifier bsd | spdx license identifier bsd 3 clause
bsd-4-clause | tag | spdx license identifier bsd | spdx license identifier bsd 4 clause
bsd-1-clause | tag | spdx license identifier bsd | spdx license identifier bsd 1 clause
bsd-4-clause | text | all advertising materials mentioning | all advertising materials mentioning features or use of this software must display the following acknowledge?ment
bsd-3-clause-clear | text | no express or implied licenses | no express or implied licenses to any party s patent rights are granted by this license
bsd-3-clause | text | endorse or promote products derived | (neither the names? of .{1,200}? nor the names of( its)? contributors may be used to|may not be used to) endorse or promote products derived from this software without specific prior written permission
bsd-2-clause | text | redistributions in binary form | redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer
bsd | text | redistribution and use in source | redistribution and use in source and binary forms with or without modification are permitted
bsd-2-clause | name | bsd | (simplified bsd|freebsd|bsd 2 clause|2 clause bsd|two clause bsd) license
bsd-3-clause | name | bsd | (new bsd|modified bsd|revised bsd|bsd 3 clause|3 clause bsd|three clause bsd) license
bsd-4-clause | name | bsd | (original bsd|bsd 4 clause|4 clause bsd) license
bsd-3-clause | link | opensource org licenses bsd | (www )?opensource org licenses bsd 3 clause
bsd-2-clause | link | opensource org licenses bsd | (www )?opensource org licenses bsd 2 clause
bsd | notice | bsd style license | bsd style license
bsd | name | bsd license | bsd license
cc0-1.0 | tag | cc0 1 0 | (spdx license identifier )?cc0 1 0( universal)?
cc0-1.0 | link | creativecommons org publicdomain zero | creativecommons org publicdomain zero 1 0
cc0-1.0 | text | waives all of his or her rights | waives all of his or her rights to the work worldwide under copyright law
cc-by-nc-nd-4.0 | tag | cc by nc nd | cc by nc nd 4 0
cc-by-nc-nd-3.0 | tag | cc by nc nd | cc by nc nd 3 0
cc-by-nc-sa-4.0 | tag | cc by nc sa | cc by nc sa 4 0
cc-by-nc-sa-3.0 | tag | cc by nc sa | cc by nc sa 3 0
cc-by-nc-sa-2.5 | tag | cc by nc sa | cc by nc sa 2 5
cc-by-nc-4.0 | tag | cc by nc | cc by nc 4 0
cc-by-nc-3.0 | tag | cc by nc | cc by nc 3 0
cc-by-nd-4.0 | tag | cc by nd | cc by nd 4 0
cc-by-nd-3.0 | tag | cc by nd | cc by nd 3 0
cc-by-sa-4.0 | tag | cc by sa | cc by sa 4 0
cc-by-sa-3.0 | tag | cc by sa | cc by sa 3 0
cc-by-sa-2.5 | tag | cc by sa | cc by sa 2 5
cc-by-4.0 | tag | cc by 4 0 | cc by 4 0
cc-by-3.0 | tag | cc by 3 0 | cc by 3 0
cc-by-2.5 | tag | cc by 2 5 | cc by 2 5
cc-by-nc-nd-4.0 | link | creativecommons org licenses by nc nd | creativecommons org licenses by nc nd 4 0
cc-by-nc-nd | link | creativecommons org licenses by nc nd | creativecommons org licenses by nc nd( [123] [05])?
cc-by-nc-sa-4.0 | link | creativecommons org licenses by nc sa | creativecommons org licenses by nc sa 4 0
cc-by-nc-sa | link | creativecommons org licenses by nc sa | creativecommons org licenses by nc sa( [123] [05])?
cc-by-nc-4.0 | link | creativecommons org licenses by nc | creativecommons org licenses by nc 4 0
cc-by-nc | link | creativecommons org licenses by nc | creativecommons org licenses by nc( [123] [05])?
cc-by-nd-4.0 | link | creativecommons org licenses by nd | creativecommons org licenses by nd 4 0
cc-by-nd | link | creativecommons org licenses by nd | creativecommons org licenses by nd( [123] [05])?
cc-by-sa-4.0 | link | creativecommons org licenses by sa | creativecommons org licenses by sa 4 0
cc-by-sa-3.0 | link | creativecommons org licenses by sa | creativecommons org licenses by sa 3 0
cc-by-sa | link | creativecommons org licenses by sa | creativecommons org licenses by sa( [12] [05])?
cc-by-4.0 | link | creativecommons org licenses by | creativecommons org licenses by 4 0
cc-by | link | creativecommons org licenses by | creativecommons org licenses by( [123] [05])?
cc-by-nc-nd | name | attribution noncommercial no | (creative commons )?attribution noncommercial no ?deriv(ative work)?s
cc-by-nc-sa | name | attribution noncommercial share | (creative commons )?attribution noncommercial share ?alike
cc-by-nc | name | attribution noncommercial | (creative commons )?attribution noncommercial( [1234] [05])?( international| unported)?
cc-by-nd | name | attribution no | creative commons attribution no ?deriv(ative work)?s
cc-by-sa-4.0 | name | attribution share | (creative commons )?attribution share ?alike 4 0( international)?
cc-by-sa-3.0 | name | attribution share | (creative commons )?attribution share ?alike 3 0( unported)?
cc-by-sa | name | attribution share | (creative commons )?attribution share ?alike
cc-by-4.0 | name | creative commons attribution | creative commons attribution 4 0( international)?
cc-by-3.0 | name | creative commons attribution | creative commons attribution 3 0( unported)?
cc-by | name | creative commons attribution | creative commons attribution( license)?
cc-by-nc-nd | name | cc by nc nd | cc by nc nd
cc-by-nc-sa | name | cc by nc sa | cc by nc sa
cc-by-nc | name | cc by nc | cc by nc
cc-by-nd | name | cc by nd | cc by nd
cc-by-sa | name | cc by sa | cc by sa
cc | hint | creative commons license | creative commons license
mpl-2.0 | tag | spdx license identifier mpl | spdx license identifier mpl 2 0
mpl-1.1 | tag | spdx license identifier mpl | spdx license identifier mpl 1 1
mpl-2.0 | notice | mozilla public license | subject to the terms of the mozilla public license v 2 0
mpl-1.1 | notice | mozilla public license | subject to the mozilla public license version 1 1
mpl-2.0 | link | mozilla org mpl 2 0 | mozilla org mpl 2 0
mpl-2.0 | name | mozilla public license | mozilla public license (version |v ?)?2 0
mpl-1.1 | name | mozilla public license | mozilla public license (version |v ?)?1 1
mpl-1.0 | name | mozilla public license | mozilla public license (version |v ?)?1 0
mpl | name | mozilla public license | mozilla public license
epl-2.0 | tag | spdx license identifier epl | spdx license identifier epl 2 0
epl-1.0 | tag | spdx license identifier epl | spdx license identifier epl 1 0
epl-2.0 | link | eclipse org legal epl | (www )?eclipse org legal epl (v ?)?2( ?0)?
epl-1.0 | link | eclipse org legal epl | (www )?eclipse org legal epl v10
epl-2.0 | name | eclipse public license | eclipse public license (version |v ?)?2 0
epl-1.0 | name | eclipse public license | eclipse public license (version |v ?)?1 0
epl | name | eclipse public license | eclipse public license
edl-1.0 | name | eclipse distribution license | eclipse distribution license( (version |v ?)?1 0)?
cddl-1.1 | name | common development and distribution license | common development and distribution license (version |v ?)?1 1
cddl-1.0 | name | common development and distribution license | common development and distribution license( cddl)?( (version |v ?)?1 0)?
cddl | name | cddl | cddl( (version |v ?)?1 [01])?
cpl-1.0 | name | common public license | common public license( (version |v ?)?1 0)?
ipl-1.0 | name | ibm public license | ibm public license( (version |v ?)?1 0)?
eupl-1.2 | name | european union public licen | european union public licen[cs]e( eupl)? (version |v ?)?1 2
eupl-1.1 | name | european union public licen | european union public licen[cs]e( eupl)? (version |v ?)?1 1
eupl | name | european union public licen | european union public licen[cs]e
eupl-1.2 | tag | eupl 1 2 | (spdx license identifier )?eupl 1 2
osl-3.0 | name | open software license | open software license( (version |v ?)?3 0)?
afl-3.0 | name | academic free license | academic free license( (version |v ?)?3 0)?
artistic-2.0 | name | artistic license 2 0 | (the )?artistic license 2 0
artistic-1.0 | name | artistic license | (the )?(perl )?artistic license
perl | notice | same terms as perl | under the same terms as perl( 5)?( itself)?
zlib | text | this software is provided as is without any express | this software is provided as is without any express or implied warranty in no event will the authors be held liable for any damages arising from the use of this software
zlib | text | the origin of this software must not be misrepresented | the origin of this software must not be misrepresented you must not claim that you wrote the original software
zlib | name | zlib | zlib( libpng)? license
libpng | name | png reference library license | png reference library license( version 2)?
bsl-1.0 | tag | spdx license identifier bsl | spdx license identifier bsl 1 0
bsl-1.0 | notice | boost software license | distributed under the boost software license version 1 0
bsl-1.0 | link | boost org license | (www )?boost org license 1 0( txt)?
bsl-1.0 | name | boost software license | boost software license( (version |v ?)?1 0)?
unlicense | text | free and unencumbered software | this is free and unencumbered software released into the public domain
unlicense | link | unlicense org | unlicense org
unlicense | tag | spdx license identifier unlicense | spdx license identifier unlicense
wtfpl | name | what the fuck you want to public license | do what the fuck you want to public license
wtfpl | tag | spdx license identifier wtfpl | spdx license identifier wtfpl
psf-2.0 | name | python software foundation license | python software foundation license( (version |v ?)?2)?
python-2.0 | text | psf license agreement | psf license agreement for python 2
ruby | name | ruby license | (the )?ruby license
php-3.01 | name | php license | php license (version |v ?)?3 01
php-3.0 | name | php license | php license( (version |v ?)?3 0)?
openssl | text | developed by the openssl project | this product includes software developed by the openssl project
openssl | name | openssl license | openssl license
sspl-1.0 | name | server side public license | server side public license( (version |v ?)?1)?
sspl-1.0 | tag | sspl 1 0 | (spdx license identifier )?sspl 1 0
busl-1.1 | name | business source license | business source license( 1 1)?
elastic-2.0 | name | elastic license | elastic license( 2 0| v2)?
commons-clause | name | commons clause | commons clause( license condition)?( v1 0)?
polyform | name | polyform | polyform (noncommercial|small business|shield|strict|internal use|perimeter) license( 1 0 [01])?
ofl-1.1 | name | sil open font license | sil open font license( ofl)?( (version |v ?)?1 1)?
ofl-1.1 | link | scripts sil org ofl | scripts sil org ofl
odbl-1.0 | name | open database license | open (data commons open )?database license( odbl)?( v?1 0)?
odc-by-1.0 | name | open data commons attribution license | open data commons attribution license( v1 0)?
pddl-1.0 | name | public domain dedication and license | (open data commons )?public domain dedication and license( v?1 0)?
cdla-permissive | name | community data license agreement permissive | community data license agreement permissive( (version )?[12] 0)?
cdla-sharing | name | community data license agreement sharing | community data license agreement sharing( (version )?1 0)?
ms-pl | name | microsoft public license | microsoft public license( ms pl)?
ms-rl | name | microsoft reciprocal license | microsoft reciprocal license( ms rl)?
ncsa | name | university of illinois | university of illinois( ncsa)? open source license
w3c | name | w3c software | w3c software( and document)?( notice and)? license
unicode-dfs | name | unicode inc license agreement | unicode inc license agreement data files and software
icu | name | icu license | icu license( icu 1 8 1 and later)?
ijg | text | work of the independent jpeg group | based in part on the work of the independent jpeg group
ftl | name | freetype project license | freetype project license
json | text | good not evil | the software shall be used for good not evil
beerware | text | you can buy me a beer in return | you can buy me a beer in return
cecill-2.1 | name | cecill | cecill (free software license agreement )?(version |v ?)?2 1
cecill-b | name | cecill b | cecill b( free software license agreement)?
cecill-c | name | cecill c | cecill c( free software license agreement)?
cecill | name | cecill | cecill( free software)? licen[cs]e
mulanpsl-2.0 | name | mulan psl | mulan psl ?v2
qpl-1.0 | name | q public license | q public license( (version )?1 0)?
sleepycat | name | sleepycat license | sleepycat license
zpl-2.1 | name | zope public license | zope public license( zpl)?( (version )?2 1)?
lppl-1.3c | name | latex project public license | latex project public license( (version )?1 3c?)?
npl-1.1 | name | netscape public license | netscape public license( (version )?1 [01])?
apsl-2.0 | name | apple public source license | apple public source license( (version )?2 0)?
upl-1.0 | name | universal permissive license | universal permissive license( upl)?( (version |v ?)?1 0)?
vim | name | vim license | vim license
tcl | name | tcl tk license | tcl tk license
blueoak-1.0.0 | name | blue oak model license | blue oak model license( 1 0 0)?
openrail | name | openrail | (creativeml |bigscience |bigcode )?openrail( m)?( license)?
public-domain | notice | public domain | (dedicated to|released into|placed in|is in) the public domain
proprietary | notice | unauthorized copying | unauthorized copying of this file via any medium is strictly prohibited
proprietary | notice | proprietary and confidential | proprietary and confidential
proprietary | hint | all rights reserved | all rights reserved
"""


class Rule(NamedTuple):
    label: str
    kind: str
    keyword: str
    pattern: re.Pattern


def whole_words(pattern: str) -> re.Pattern:
    return re.compile(f"(?<![^ ])(?:{pattern})(?![^ ])")


def read_rules(lines: str = RULES) -> list[Rule]:
    parts = (line.split(" | ", 3) for line in lines.strip().splitlines())
    return [Rule(label, kind, keyword, whole_words(pattern)) for label, kind, keyword, pattern in parts]
