"""Signatures of software and content licences, one per line: ``label | weight | signature``.

A signature is a regular expression over lower-case words parted by single spaces; it starts with a
plain word, its keyword, and ends with a whole word. Punctuation counts as a space, so version 2.0 reads
``2 0``. The weight (1 to 100) says how surely the words name this licence: of two signatures
that cover the same words, the heavier one counts, then the longer, then the earlier line.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

SIGNATURES = """
mit | 90 | mit licen[cs]ed?
mit | 95 | mit licen[cs]e mit
mit | 90 | licensed under (the )?mit
mit | 90 | released under (the )?(terms of the )?mit licen[cs]e
mit | 85 | distributed under (the )?(terms of the )?mit
mit | 100 | permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
mit | 85 | opensource org licenses mit
mit | 100 | spdx license identifier mit
mit-0 | 96 | mit no attribution
mit-0 | 100 | spdx license identifier mit 0
x11 | 85 | x11 licen[cs]e
x11 | 100 | spdx license identifier x11
apache-2.0 | 95 | apache licen[cs]e (version |v )?2( 0)?
apache-2.0 | 95 | apache software licen[cs]e (version |v )?2( 0)?
apache-2.0 | 97 | licensed under the apache licen[cs]e (version |v )?2( 0)?
apache-2.0 | 90 | apache 2 0
apache-2.0 | 95 | apache org licenses license 2 0
apache-2.0 | 100 | spdx license identifier apache 2 0
apache-1.1 | 95 | apache (software )?licen[cs]e (version |v )?1 1
apache-1.1 | 100 | spdx license identifier apache 1 1
apache-1.0 | 95 | apache (software )?licen[cs]e (version |v )?1 0
apache-1.0 | 100 | spdx license identifier apache 1 0
apache | 60 | apache (software )?licen[cs]e
apache | 62 | licensed under the apache licen[cs]e
gpl-1.0 | 95 | gnu general public licen[cs]e (as published by the free software foundation )?(either )?(version |v )1( 0)?
gpl-1.0 | 100 | spdx license identifier gpl 1 0( only| or later)?
gpl-2.0 | 95 | gnu general public licen[cs]e (as published by the free software foundation )?(either )?(version |v )2( 0)?
gpl-2.0 | 90 | general public licen[cs]e (version |v )2( 0)?
gpl-2.0 | 90 | gpl (version |v )?2( 0)?
gpl-2.0 | 90 | gplv2
gpl-2.0 | 92 | gnu gpl (version |v )?2( 0)?
gpl-2.0 | 100 | spdx license identifier gpl 2 0( only| or later)?
gpl-3.0 | 95 | gnu general public licen[cs]e (as published by the free software foundation )?(either )?(version |v )3( 0)?
gpl-3.0 | 90 | general public licen[cs]e (version |v )3( 0)?
gpl-3.0 | 90 | gpl (version |v )?3( 0)?
gpl-3.0 | 90 | gplv3
gpl-3.0 | 92 | gnu gpl (version |v )?3( 0)?
gpl-3.0 | 100 | spdx license identifier gpl 3 0( only| or later)?
gpl | 60 | general public licen[cs]e
gpl | 65 | gnu general public licen[cs]e
gpl | 60 | gnu gpl
gpl | 55 | licensed under (the )?gpl
gpl | 65 | gnu org licenses gpl
lgpl-2.0 | 96 | gnu library general public licen[cs]e( version 2( 0)?)?
lgpl-2.0 | 100 | spdx license identifier lgpl 2 0( only| or later)?
lgpl-2.1 | 96 | gnu lesser general public licen[cs]e (as published by the free software foundation )?(either )?(version |v )2 1
lgpl-2.1 | 96 | lesser general public licen[cs]e (version |v )2 1
lgpl-2.1 | 92 | lgpl (version |v )?2 1
lgpl-2.1 | 100 | spdx license identifier lgpl 2 1( only| or later)?
lgpl-3.0 | 96 | gnu lesser general public licen[cs]e (as published by the free software foundation )?(either )?(version |v )3( 0)?
lgpl-3.0 | 92 | lgpl (version |v )?3( 0)?
lgpl-3.0 | 100 | spdx license identifier lgpl 3 0( only| or later)?
lgpl | 70 | gnu lesser general public licen[cs]e
lgpl | 68 | lesser general public licen[cs]e
lgpl | 65 | gnu lgpl
lgpl | 65 | gnu org licenses lgpl
agpl-3.0 | 96 | gnu affero general public licen[cs]e (as published by the free software foundation )?(either )?(version |v )3( 0)?
agpl-3.0 | 92 | agpl (version |v )?3( 0)?
agpl-3.0 | 92 | agplv3
agpl-3.0 | 100 | spdx license identifier agpl 3 0( only| or later)?
agpl | 72 | gnu affero general public licen[cs]e
agpl | 70 | affero general public licen[cs]e
agpl | 65 | gnu agpl
gfdl-1.1 | 96 | gnu free documentation licen[cs]e (version |v )1 1
gfdl-1.2 | 96 | gnu free documentation licen[cs]e (version |v )1 2
gfdl-1.3 | 96 | gnu free documentation licen[cs]e (version |v )1 3
gfdl | 75 | gnu free documentation licen[cs]e
gfdl | 70 | gfdl
bsd-2-clause | 95 | bsd 2 clause( licen[cs]e)?
bsd-2-clause | 95 | 2 clause bsd( licen[cs]e)?
bsd-2-clause | 93 | simplified bsd( licen[cs]e)?
bsd-2-clause | 93 | freebsd licen[cs]e
bsd-2-clause | 100 | spdx license identifier bsd 2 clause
bsd-3-clause | 95 | bsd 3 clause( licen[cs]e)?
bsd-3-clause | 95 | 3 clause bsd( licen[cs]e)?
bsd-3-clause | 93 | new bsd licen[cs]e
bsd-3-clause | 93 | modified bsd licen[cs]e
bsd-3-clause | 92 | neither the name of .{1,60} nor the names of its contributors may be used to endorse or promote products
bsd-3-clause | 100 | spdx license identifier bsd 3 clause
bsd-4-clause | 95 | bsd 4 clause( licen[cs]e)?
bsd-4-clause | 93 | original bsd licen[cs]e
bsd-4-clause | 90 | all advertising materials mentioning features or use of this software must display
bsd-4-clause | 100 | spdx license identifier bsd 4 clause
0bsd | 95 | zero clause bsd( licen[cs]e)?
0bsd | 100 | spdx license identifier 0bsd
bsd | 60 | bsd( style)? licen[cs]e
bsd | 62 | redistribution and use in source and binary forms with or without modification are permitted
isc | 95 | isc licen[cs]e
isc | 90 | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
isc | 100 | spdx license identifier isc
mpl-1.0 | 96 | mozilla public licen[cs]e (version |v )?1 0
mpl-1.0 | 100 | spdx license identifier mpl 1 0
mpl-1.1 | 96 | mozilla public licen[cs]e (version |v )?1 1
mpl-1.1 | 100 | spdx license identifier mpl 1 1
mpl-2.0 | 96 | mozilla public licen[cs]e (version |v )?2( 0)?
mpl-2.0 | 92 | mozilla org mpl 2 0
mpl-2.0 | 92 | mpl 2 0
mpl-2.0 | 100 | spdx license identifier mpl 2 0
mpl | 70 | mozilla public licen[cs]e
epl-1.0 | 96 | eclipse public licen[cs]e (version |v )?1( 0)?
epl-1.0 | 100 | spdx license identifier epl 1 0
epl-2.0 | 96 | eclipse public licen[cs]e (version |v )?2( 0)?
epl-2.0 | 100 | spdx license identifier epl 2 0
epl | 70 | eclipse public licen[cs]e
edl-1.0 | 95 | eclipse distribution licen[cs]e
cddl-1.0 | 96 | common development and distribution licen[cs]e (version |v )?1 0
cddl-1.1 | 96 | common development and distribution licen[cs]e (version |v )?1 1
cddl | 72 | common development and distribution licen[cs]e
cddl | 68 | cddl
cpl-1.0 | 92 | common public licen[cs]e
cpal-1.0 | 95 | common public attribution licen[cs]e
eupl-1.1 | 96 | european union public licen[cs]e (version |v )?1 1
eupl-1.2 | 96 | european union public licen[cs]e (version |v )?1 2
eupl | 72 | european union public licen[cs]e
eupl | 68 | eupl
osl-3.0 | 96 | open software licen[cs]e (version |v )?3( 0)?
osl | 70 | open software licen[cs]e
afl-3.0 | 96 | academic free licen[cs]e (version |v )?3( 0)?
afl | 72 | academic free licen[cs]e
artistic-1.0 | 94 | artistic licen[cs]e (version |v )?1( 0)?
artistic-2.0 | 96 | artistic licen[cs]e (version |v )?2( 0)?
artistic | 70 | artistic licen[cs]e
bsl-1.0 | 95 | boost software licen[cs]e
bsl-1.0 | 92 | boost org license 1 0
bsl-1.0 | 100 | spdx license identifier bsl 1 0
busl-1.1 | 95 | business source licen[cs]e
sspl-1.0 | 95 | server side public licen[cs]e
elastic-2.0 | 95 | elastic licen[cs]e (version |v )?2( 0)?
commons-clause | 92 | commons clause
polyform | 92 | polyform (noncommercial|small business|shield|strict|perimeter|internal use)( licen[cs]e)?
zlib | 93 | zlib licen[cs]e
zlib | 93 | zlib libpng licen[cs]e
zlib | 88 | this software is provided as is without any express or implied warranty in no event will the authors be held liable
libpng | 92 | libpng licen[cs]e
openssl | 93 | openssl licen[cs]e
curl | 93 | curl licen[cs]e
php-3.0 | 95 | php licen[cs]e (version |v )?3( 0)?
php | 75 | php licen[cs]e
python-2.0 | 93 | python software foundation licen[cs]e
python-2.0 | 90 | psf licen[cs]e
ruby | 90 | ruby licen[cs]e
perl | 88 | same terms as perl( itself)?
postgresql | 94 | postgresql licen[cs]e
ncsa | 94 | university of illinois ncsa open source licen[cs]e
ncsa | 92 | ncsa open source licen[cs]e
w3c | 93 | w3c (software |document )?(notice and )?licen[cs]e
unicode | 92 | unicode (data files and software )?licen[cs]e
ofl-1.1 | 95 | sil open font licen[cs]e( (version |v )?1 1)?
ofl-1.1 | 90 | open font licen[cs]e
ofl-1.1 | 100 | spdx license identifier ofl 1 1
wtfpl | 96 | do what the fuck you want to public licen[cs]e
wtfpl | 92 | wtfpl
beerware | 92 | beerware( licen[cs]e)?
beerware | 92 | beer ware licen[cs]e
unlicense | 93 | this is free and unencumbered software released into the public domain
unlicense | 92 | unlicense org
unlicense | 88 | unlicense
unlicense | 100 | spdx license identifier unlicense
ms-pl | 94 | microsoft public licen[cs]e
ms-rl | 94 | microsoft reciprocal licen[cs]e
mulan-2.0 | 94 | mulan permissive software licen[cs]e
cecill | 93 | cecill( b| c)?( licen[cs]e)?
qpl-1.0 | 93 | q public licen[cs]e
ipl-1.0 | 93 | ibm public licen[cs]e
apsl | 93 | apple public source licen[cs]e
nasa | 93 | nasa open source agreement
vim | 90 | vim licen[cs]e
latex | 93 | latex project public licen[cs]e
cc0-1.0 | 96 | creative commons zero( 1 0)?
cc0-1.0 | 94 | cc0( 1 0)?( universal)?
cc0-1.0 | 96 | creativecommons org publicdomain zero 1 0
cc0-1.0 | 100 | spdx license identifier cc0 1 0
cc-by | 90 | cc by( [1-4] [05])?
cc-by | 92 | creative commons attribution( [1-4] [05])?( international| unported| generic)?( licen[cs]e)?
cc-by | 92 | creativecommons org licenses by( [1-4] [05])?
cc-by-sa | 95 | cc by sa( [1-4] [05])?
cc-by-sa | 96 | creative commons attribution share ?alike( [1-4] [05])?
cc-by-sa | 96 | creativecommons org licenses by sa( [1-4] [05])?
cc-by-nd | 95 | cc by nd( [1-4] [05])?
cc-by-nd | 96 | creative commons attribution no ?deriv(ative)?s?( works)?( [1-4] [05])?
cc-by-nd | 96 | creativecommons org licenses by nd( [1-4] [05])?
cc-by-nc | 95 | cc by nc( [1-4] [05])?
cc-by-nc | 96 | creative commons attribution non ?commercial( [1-4] [05])?
cc-by-nc | 96 | creativecommons org licenses by nc( [1-4] [05])?
cc-by-nc-sa | 98 | cc by nc sa( [1-4] [05])?
cc-by-nc-sa | 98 | creative commons attribution non ?commercial share ?alike( [1-4] [05])?
cc-by-nc-sa | 98 | creativecommons org licenses by nc sa( [1-4] [05])?
cc-by-nc-nd | 98 | cc by nc nd( [1-4] [05])?
cc-by-nc-nd | 98 | creative commons attribution non ?commercial no ?deriv(ative)?s?( works)?( [1-4] [05])?
cc-by-nc-nd | 98 | creativecommons org licenses by nc nd( [1-4] [05])?
cc | 55 | creative commons( licen[cs]e)?
odbl-1.0 | 94 | open database licen[cs]e
odc-by-1.0 | 94 | open data commons attribution licen[cs]e
pddl-1.0 | 94 | public domain dedication and licen[cs]e
ogl-uk | 92 | open government licen[cs]e
public-domain | 60 | public domain
public-domain | 75 | released into the public domain
public-domain | 75 | dedicated to the public domain
reserved | 50 | all rights reserved
reserved | 45 | no part of this (publication|book|work) may be reproduced
reserved | 45 | may not be (copied|reproduced|redistributed) without (the )?(prior |express )?(written )?permission
proprietary | 55 | proprietary and confidential
proprietary | 50 | unauthorized (copying|reproduction|distribution) of this (file|material|work|document)
proprietary | 55 | end user licen[cs]e agreement
"""


@dataclass(frozen=True)
class Signature:
    """Words that name a licence; see the module's text for its parts."""

    label: str
    weight: int
    pattern: str

    @property
    def keyword(self) -> str:
        """The plain word that every match starts with."""
        return re.match("[a-z0-9]+", self.pattern).group()


def signatures() -> list[Signature]:
    """All signatures, in order."""
    rows = [line.split(" | ") for line in SIGNATURES.strip().splitlines()]
    return [Signature(label, int(weight), pattern) for label, weight, pattern in rows]
