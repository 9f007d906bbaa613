"""Signatures of licences, in order of priority.

A line holds a label, how sure a match makes it (in percent), a keyword and a
regular expression. The expressions run over lower-case words with one space
between them, and only where the keyword occurs. An earlier line wins over a
later one that matches inside the same passage.
"""

# label | sure | keyword | expression
_SIGNATURES = r"""
agpl-3|100|affero|gnu affero general public license( as published by the free software foundation)?( either)? version 3( or( at your option)? any later version)?
agpl-3|95|affero|affero general public license v ?3( 0)?
agpl-1|90|affero|affero general public license version 1
agpl-3|80|affero|(gnu )?affero general public license
agpl-3|85|agpl|agpl ?v? ?3( 0)?( only| or later)?
lgpl-2.1|100|lesser|gnu lesser general public license( as published by the free software foundation)?( either)? version 2 1( of the license)?( or( at your option)? any later version)?
lgpl-3|100|lesser|gnu lesser general public license( as published by the free software foundation)?( either)? version 3( of the license)?( or( at your option)? any later version)?
lgpl-2|95|library|gnu library general public license( as published by the free software foundation)?( either)? version 2
lgpl-2.1|85|lgpl|lgpl ?v? ?2 1( only| or later)?
lgpl-3|85|lgpl|lgpl ?v? ?3( 0)?( only| or later)?
lgpl-2|85|lgpl|lgpl ?v? ?2 0( only| or later)?
lgpl|70|lesser|(gnu )?lesser general public license
lgpl|70|library|gnu library general public license
lgpl|55|lgpl|(licensed|released|distributed) under (the )?(gnu )?lgpl
gpl-3|100|general public|gnu general public license( as published by the free software foundation)?( either)? version 3( 0)?( of the license)?( or( at your option)? any later version)?
gpl-2|100|general public|gnu general public license( as published by the free software foundation)?( either)? version 2( 0)?( of the license)?( or( at your option)? any later version)?
gpl-1|95|general public|gnu general public license( as published by the free software foundation)?( either)? version 1
gpl-3|95|general public|gnu general public license v ?3( 0)?
gpl-2|95|general public|gnu general public license v ?2( 0)?
gpl-3|85|gpl|(gnu )?gpl ?v? ?3( 0)?( only| or later)?
gpl-2|85|gpl|(gnu )?gpl ?v? ?2( 0)?( only| or later)?
gpl-3|90|gnu org|gnu org licenses gpl 3 0
gpl-2|90|gnu org|gnu org licenses (old licenses )?gpl 2 0
lgpl-3|90|gnu org|gnu org licenses lgpl 3 0
agpl-3|90|gnu org|gnu org licenses agpl( 3 0)?
gfdl-1.3|95|documentation|gnu free documentation license version 1 3
gfdl-1.2|95|documentation|gnu free documentation license version 1 2
gfdl-1.1|95|documentation|gnu free documentation license version 1 1
gfdl|75|documentation|(gnu )?free documentation license
gpl|70|general public|(gnu )?general public license
gpl|60|free software|terms of the gnu gpl
gpl|55|gpl|(licensed|released|distributed) under (the )?(gnu )?gpl
apache-2|100|apache|licensed under the apache license version 2( 0)?( the license)?
apache-2|95|apache|apache license version 2( 0)?
apache-2|90|apache|apache org licenses license 2 0
apache-2|85|apache|apache( software)? license v? ?2( 0)?
apache-2|80|apache|apache 2 0 license
apache-1.1|95|apache|apache( software)? license version 1 1
apache-1|95|apache|apache( software)? license version 1 0
apache|60|apache|apache( software)? license
mit|100|permission|permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
mit|95|mit|(licensed|released|distributed|available|published) under (the )?(terms of the )?mit license
mit|85|mit|the mit license
mit|85|opensource|opensource org licenses mit( license)?
mit|75|mit|mit license
mit-0|90|mit|mit no attribution
x11|85|x11|x11 license
isc|100|permission|permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice
0bsd|100|permission|permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
isc|80|isc|(the )?isc license
hpnd|90|permission|permission to use copy modify and distribute this software and its documentation for any purpose
bsd-4|100|advertising|all advertising materials mentioning features or use of this software must display
bsd-3|100|neither the name|neither the name of .{1,80} nor the names of its contributors may be used to endorse or promote
bsd-2|90|redistribution|redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met
bsd-4|90|bsd|(bsd 4 clause|four clause bsd|4 clause bsd|original bsd)( license)?
bsd-3|90|bsd|(bsd 3 clause|three clause bsd|3 clause bsd|new bsd|modified bsd|revised bsd)( license)?
bsd-2|90|bsd|(bsd 2 clause|two clause bsd|2 clause bsd|simplified bsd|freebsd)( license)?
0bsd|90|bsd|(zero clause bsd|bsd zero clause|0bsd)( license)?
bsd|70|bsd|bsd( style)? licen[cs]e
bsd|65|bsd|(licensed|released|distributed) under (the )?bsd
mpl-2|100|mozilla|subject to the terms of the mozilla public license v(ersion)? 2 0
mpl-2|95|mozilla|mozilla public license( v| version)? 2( 0)?
mpl-1.1|95|mozilla|mozilla public license( v| version)? 1 1
mpl-1|95|mozilla|mozilla public license( v| version)? 1 0
mpl-2|90|mozilla|mozilla org mpl 2 0
mpl|70|mozilla|mozilla public license
epl-2|95|eclipse|eclipse public license( v| version)? 2( 0)?
epl-1|95|eclipse|eclipse public license( v| version)? 1( 0)?
epl|70|eclipse|eclipse public license
edl-1|90|eclipse|eclipse distribution license( v| version)? 1 0
cpl-1|90|common public|common public license( version)? 1 0
ipl-1|90|ibm|ibm public license( version)? 1 0
cddl-1.1|95|common development|common development and distribution license( version)? 1 1
cddl-1|95|common development|common development and distribution license( version)? 1( 0)?
cddl|75|common development|common development and distribution license
eupl-1.2|95|european|european union public licen[cs]e( v| version)? 1 2
eupl-1.1|95|european|european union public licen[cs]e( v| version)? 1 1
eupl|75|european|european union public licen[cs]e
cecill-2.1|90|cecill|cecill( free software license agreement)? version 2 1
cecill-b|90|cecill|cecill b
cecill-c|90|cecill|cecill c
cecill|70|cecill|cecill licen[cs]e
cc-by-nc-nd|95|creative commons|creative commons attribution non ?commercial no ?deriv(ative)?s?( works)?( [1-4] [05])?
cc-by-nc-sa|95|creative commons|creative commons attribution non ?commercial share ?alike( [1-4] [05])?
cc-by-nc|95|creative commons|creative commons attribution non ?commercial( [1-4] [05])?
cc-by-nd|95|creative commons|creative commons attribution no ?deriv(ative)?s?( works)?( [1-4] [05])?
cc-by-sa|95|creative commons|creative commons attribution share ?alike( [1-4] [05])?
cc-by|90|creative commons|creative commons attribution( [1-4] [05])?
cc0|95|creative commons|creative commons (cc0|zero)( 1 0)?
cc-by-nc-nd|90|creativecommons|creativecommons org licenses by nc nd
cc-by-nc-sa|90|creativecommons|creativecommons org licenses by nc sa
cc-by-nc|90|creativecommons|creativecommons org licenses by nc
cc-by-nd|90|creativecommons|creativecommons org licenses by nd
cc-by-sa|90|creativecommons|creativecommons org licenses by sa
cc-by|90|creativecommons|creativecommons org licenses by
cc0|95|creativecommons|creativecommons org publicdomain zero
cc-by-nc-nd|85|cc by|cc by nc nd( [1-4] [05])?
cc-by-nc-sa|85|cc by|cc by nc sa( [1-4] [05])?
cc-by-nc|85|cc by|cc by nc( [1-4] [05])?
cc-by-nd|85|cc by|cc by nd( [1-4] [05])?
cc-by-sa|85|cc by|cc by sa( [1-4] [05])?
cc-by|80|cc by|cc by( [1-4] [05])?
cc0|85|cc0|cc0( 1 0)?( universal)?
creative-commons|50|creative commons|creative commons licen[cs]e
unlicense|100|unencumbered|this is free and unencumbered software released into the public domain
unlicense|85|unlicense|(the )?unlicense( org)?
public-domain|80|public domain|(released|placed|dedicated) (in|into|to) the public domain
wtfpl|95|do what the|do what the fuck you want to public license
wtfpl|85|wtfpl|wtfpl
beerware|90|beer|(the )?beer ?ware license
zlib|100|implied warranty|provided as is without any express or implied warranty in no event will the authors be held liable for any damages
zlib|80|zlib|zlib( libpng)? license
libpng|85|libpng|libpng license( version 2)?
bsl-1|95|boost|boost software license( version)? 1 0
bsl-1|75|boost|boost software license
busl-1.1|90|business source|business source license( version)? 1 1
sspl-1|95|server side|server side public license( v| version)? ?1
elastic-2|90|elastic|elastic license( v| version)? ?2( 0)?
commons-clause|90|commons clause|commons clause( license)? condition
confluent|85|confluent|confluent community license
polyform-nc|85|polyform|polyform noncommercial license
polyform|75|polyform|polyform [a-z ]{1,30}license
artistic-2|95|artistic|artistic license( version)? 2( 0)?
artistic-1|90|artistic|artistic license( version)? 1( 0)?
artistic|70|artistic|artistic license
perl|80|perl|same terms as perl itself
python-2|90|python|python software foundation license( version 2)?
psf|75|psf|psf license
php-3|90|php|php license( version)? 3( 0[01]?)?
ruby|80|ruby|ruby license
openssl|90|openssl|openssl( toolkit)? license
ssleay|85|ssleay|ssleay license
curl|80|curl|curl license
postgresql|90|postgresql|postgresql licen[cs]e
ncsa|90|illinois|university of illinois ncsa open source license
ecl-2|90|educational|educational community license( version)? 2 0
afl-3|90|academic|academic free license( v| version)? ?3 0
osl-3|90|open software|open software license( v| version)? ?3 0
ofl-1.1|95|font|sil open font license( version)? 1 1
ofl|75|font|open font license
odbl-1|90|database|open database licen[cs]e( v| version)?( 1 0)?
odc-by|90|open data|open data commons attribution licen[cs]e
pddl|90|public domain|public domain dedication and licen[cs]e
ogl-uk-3|90|open government|open government licen[cs]e v ?3( 0)?
ogl|75|open government|open government licen[cs]e
etalab-2|90|ouverte|licence ouverte( etalab)?( version)? 2 0
ms-pl|90|microsoft|microsoft public license
ms-rl|90|microsoft|microsoft reciprocal license
apsl-2|90|apple|apple public source license( version)? 2( 0)?
nasa|85|nasa|nasa open source agreement
unicode|85|unicode|unicode( data files and software)? license
w3c|85|w3c|w3c software( notice and)? license
vim|80|vim|vim license
tex|75|latex|latex project public license
llama-3|90|llama|llama 3( [0-9])? community license
llama-2|90|llama|llama 2 community license
openrail|85|openrail|(creativeml |bigscience |bigcode )?openrail( m)?( license)?
upl-1|90|universal permissive|universal permissive license( v| version)? ?1( 0)?
mulan-2|90|mulan|mulan permissive software license v ?2
proprietary|70|all rights|all rights reserved( no part of| unauthori[sz]ed)
proprietary|75|confidential|proprietary and confidential
proprietary|80|unauthori|unauthori[sz]ed (copying|use|reproduction|distribution) .{1,60}strictly prohibited
"""

# Licence tags that files carry as "SPDX-License-Identifier: ...": label and identifier.
_TAGS = """
agpl-3 AGPL-3.0, apache-1.1 Apache-1.1, apache-2 Apache-2.0, artistic-2 Artistic-2.0, bsd-2 BSD-2-Clause,
bsd-3 BSD-3-Clause, bsd-4 BSD-4-Clause, 0bsd 0BSD, bsl-1 BSL-1.0, busl-1.1 BUSL-1.1, cc0 CC0-1.0,
cc-by-nc-nd CC-BY-NC-ND, cc-by-nc-sa CC-BY-NC-SA, cc-by-nc CC-BY-NC, cc-by-nd CC-BY-ND, cc-by-sa CC-BY-SA,
cc-by CC-BY, cddl-1.1 CDDL-1.1, cddl-1 CDDL-1.0, cecill-2.1 CECILL-2.1, ecl-2 ECL-2.0, elastic-2 Elastic-2.0,
epl-1 EPL-1.0, epl-2 EPL-2.0, eupl-1.1 EUPL-1.1, eupl-1.2 EUPL-1.2, gfdl-1.3 GFDL-1.3, gpl-2 GPL-2.0,
gpl-3 GPL-3.0, isc ISC, lgpl-2 LGPL-2.0, lgpl-2.1 LGPL-2.1, lgpl-3 LGPL-3.0, mit-0 MIT-0, mit MIT,
mpl-1.1 MPL-1.1, mpl-2 MPL-2.0, ms-pl MS-PL, ms-rl MS-RL, ncsa NCSA, odbl-1 ODbL-1.0, ofl-1.1 OFL-1.1,
openssl OpenSSL, osl-3 OSL-3.0, php-3 PHP-3.01, postgresql PostgreSQL, python-2 Python-2.0, ruby Ruby,
sspl-1 SSPL-1.0, unlicense Unlicense, upl-1 UPL-1.0, w3c W3C, wtfpl WTFPL, x11 X11, zlib Zlib
"""


def signatures() -> list[tuple[str, int, str, str]]:
    """label, sure, keyword and expression, the strongest rule first."""
    tags = [tag.split() for tag in _TAGS.replace("\n", " ").split(",")]
    words = lambda name: name.lower().replace("-", " ").replace(".", " ")
    named = [(label, 100, "spdx", f"spdx license identifier {words(name)}") for label, name in tags]
    lines = [line.split("|", 3) for line in _SIGNATURES.strip().split("\n")]
    return named + [(label, int(sure), keyword, expression) for label, sure, keyword, expression in lines]
