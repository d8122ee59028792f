"""Signatures of software and content licenses.

One line for each license: its SPDX identifier, then patterns of its name, of
its address on the web and of wording that only it has, split by ``|``; ``-``
stands for none.  Patterns are regular expressions over lower-cased text, in
which a space stands for any run of white space and ASCII punctuation.
"""

SIGNATURES = r"""
0BSD | (bsd zero clause|zero clause bsd|free public) license | opensource org licenses? 0bsd | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted the software is provided
AFL-3.0 | academic free license( v| version)? 3 0 | opensource org licenses? afl 3 0 | licensed under the academic free license version 3 0
AGPL-1.0 | affero general public license( v| version)? 1( 0)? | affero org oagpl | -
AGPL-3.0 | (gnu )?affero general public license(( v| version)? ?3( 0)?)? | gnu org licenses agpl( 3 0)? | if your software can interact with users remotely through a computer network
Apache-1.0 | apache (software )?license( v| version)? 1 0 | apache org licenses license 1 0 | this product includes software developed by the apache group for use in the apache http server project
Apache-1.1 | apache (software )?license( v| version)? 1 1 | apache org licenses license 1 1 | this product includes software developed by the apache software foundation
Apache-2.0 | apache (software )?license( v| version)? ?2( 0)? | apache org licenses license 2 0 | you may not use this file except in compliance with the license you may obtain a copy
APSL-2.0 | apple public source license(( v| version)? 2 0)? | opensource apple com apsl | this file contains original code and or modifications of original code as defined in and that are subject to the apple public source license
Artistic-1.0 | artistic license( v| version)? 1( 0)? | opensource org licenses? artistic 1 0 | the intent of this document is to state the conditions under which a package may be copied
Artistic-2.0 | artistic license( v| version)? 2( 0)? | perlfoundation org artistic license 2 0 | everyone is permitted to copy and distribute verbatim copies of this license document but changing it is not allowed preamble this license establishes
BlueOak-1.0.0 | blue oak model license( 1 0 0)? | blueoakcouncil org license 1 0 0 | this license gives everyone as much permission to work with this software as possible while protecting contributors from liability
BSD-1-Clause | bsd (1|one) clause( license)? | opensource org licenses? bsd 1 clause | -
BSD-2-Clause | (bsd (2|two) clause|simplified bsd|freebsd)( license)? | opensource org licenses? bsd 2 clause | redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation
BSD-3-Clause | (bsd (3|three) clause|new bsd|modified bsd|revised bsd)( license)? | opensource org licenses? bsd 3 clause | may be used to endorse or promote products derived from this software without specific prior written permission
BSD-4-Clause | (bsd (4|four) clause|original bsd)( license)? | spdx org licenses bsd 4 clause | all advertising materials mentioning features or use of this software must display the following acknowledge?ment
BSL-1.0 | boost software license(( v| version)? 1 0)? | boost org license 1 0 txt | permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license
BUSL-1.1 | business source license(( v| version)? 1 1)? | mariadb com bsl11 | the licensor hereby grants you the right to copy modify create derivative works redistribute and make non production use of the licensed work
CAL-1.0 | cryptographic autonomy license(( v| version)? 1 0)? | opensource org licenses? cal 1 0 | -
CC-BY-3.0 | (cc by|creative commons attribution)( license)? 3 0 | creativecommons org licenses by 3 0 | -
CC-BY-4.0 | (cc by|creative commons attribution)( license)? 4 0( international)? | creativecommons org licenses by 4 0 | this work is licensed under a creative commons attribution 4 0 international license
CC-BY-NC-3.0 | (cc by nc|creative commons attribution noncommercial)( license)? 3 0 | creativecommons org licenses by nc 3 0 | -
CC-BY-NC-4.0 | (cc by nc|creative commons attribution non ?commercial)( license)? 4 0( international)? | creativecommons org licenses by nc 4 0 | -
CC-BY-NC-ND-4.0 | (cc by nc nd|creative commons attribution non ?commercial no ?deriv(ative)?s)( license)? 4 0( international)? | creativecommons org licenses by nc nd 4 0 | -
CC-BY-NC-SA-4.0 | (cc by nc sa|creative commons attribution non ?commercial share ?alike)( license)? 4 0( international)? | creativecommons org licenses by nc sa 4 0 | -
CC-BY-ND-4.0 | (cc by nd|creative commons attribution no ?deriv(ative)?s)( license)? 4 0( international)? | creativecommons org licenses by nd 4 0 | -
CC-BY-SA-3.0 | (cc by sa|creative commons attribution share ?alike)( license)? 3 0( unported)? | creativecommons org licenses by sa 3 0 | text is available under the creative commons attribution share ?alike license
CC-BY-SA-4.0 | (cc by sa|creative commons attribution share ?alike)( license)? 4 0( international)? | creativecommons org licenses by sa 4 0 | -
CC0-1.0 | (cc0|creative commons zero)( 1 0)?( universal)? | creativecommons org publicdomain zero 1 0 | the person who associated a work with this deed has dedicated the work to the public domain
CDDL-1.0 | common development and distribution license(( v| version)? 1 0)? | opensource org licenses? cddl 1 0 | -
CDDL-1.1 | common development and distribution license( v| version)? 1 1 | glassfish java net public cddl gpl 1 1 html | -
CECILL-2.1 | cecill( free software)? license( agreement)?( v| version)? 2 1 | cecill info licences licence cecill v2 1 | this software is governed by the cecill license under french law
CECILL-B | cecill b( license)? | cecill info licences licence cecill b | this software is governed by the cecill b license under french law
CECILL-C | cecill c( license)? | cecill info licences licence cecill c | this software is governed by the cecill c license under french law
CPAL-1.0 | common public attribution license(( v| version)? 1 0)? | opensource org licenses? cpal 1 0 | -
CPL-1.0 | common public license(( v| version)? 1 0)? | opensource org licenses? cpl1 0 | the accompanying program is provided under the terms of this common public license
ECL-2.0 | educational community license(( v| version)? 2 0)? | opensource org licenses? ecl 2 0 | licensed under the educational community license version 2 0
EFL-2.0 | eiffel forum license(( v| version)? 2)? | opensource org licenses? efl 2 0 | -
Elastic-2.0 | elastic license( v| version)? ?2( 0)? | elastic co licensing elastic license | you may not provide the software to third parties as a hosted or managed service
EPL-1.0 | eclipse public license( v| version)? 1( 0)? | eclipse org legal epl v10 | the accompanying program is provided under the terms of this eclipse public license
EPL-2.0 | eclipse public license( v| version)? ?2( 0)? | eclipse org legal epl (v20|2 0) | this program and the accompanying materials are made available under the terms of the eclipse public license 2 0
EUPL-1.1 | european union public licen[cs]e( v| version)? ?1 1 | joinup ec europa eu software page eupl licence eupl | -
EUPL-1.2 | european union public licen[cs]e(( v| version)? ?1 2)? | joinup ec europa eu collection eupl eupl text eupl 12 | licensed under the eupl
FTL | freetype (project )?license | freetype org license html | portions of this software are copyright the freetype project
GFDL-1.1 | gnu free documentation license( v| version)? 1 1 | gnu org licenses old licenses fdl 1 1 | -
GFDL-1.2 | gnu free documentation license( v| version)? 1 2 | gnu org licenses old licenses fdl 1 2 | -
GFDL-1.3 | gnu free documentation license(( v| version)? 1 3)? | gnu org licenses fdl( 1 3)? | with no invariant sections no front cover texts and no back cover texts
GPL-1.0 | gnu (general public license|gpl)( v| version)? ?1( 0)? | gnu org licenses old licenses gpl 1 0 | -
GPL-2.0 | (gnu )?(general public license|gpl)( v| version)? ?2( 0)? | gnu org licenses (old licenses )?gpl 2 0 | under the terms of the gnu general public license as published by the free software foundation either version 2 of the license
GPL-3.0 | (gnu )?(general public license|gpl)( v| version)? ?3( 0)? | gnu org licenses gpl( 3 0)? | under the terms of the gnu general public license as published by the free software foundation either version 3 of the license
HPND | historical permission notice and disclaimer | opensource org licenses? hpnd | permission to use copy modify and distribute this software and its documentation for any purpose and without fee is hereby granted
ICU | icu license | source icu project org repos icu | permission is hereby granted provided that the above copyright notices? and this permission notice appear in all copies of the software
IJG | independent jpeg group license | ijg org files readme | this software is based in part on the work of the independent jpeg group
IPL-1.0 | ibm public license(( v| version)? 1 0)? | opensource org licenses? ipl 1 0 | the accompanying program is provided under the terms of this ibm public license
ISC | isc license | opensource org licenses? isc | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice
LGPL-2.0 | gnu library general public license(( v| version)? ?2( 0)?)? | gnu org licenses old licenses lgpl 2 0 | under the terms of the gnu library general public license
LGPL-2.1 | (gnu )?(lesser general public license|lgpl)( v| version)? ?2 1 | gnu org licenses (old licenses )?lgpl 2 1 | under the terms of the gnu lesser general public license as published by the free software foundation either version 2 1
LGPL-3.0 | (gnu )?(lesser general public license|lgpl)( v| version)? ?3( 0)? | gnu org licenses lgpl( 3 0)? | under the terms of the gnu lesser general public license as published by the free software foundation either version 3
Libpng | libpng license | libpng org pub png src libpng license txt | the png reference library is supplied as is
Llama-2 | llama 2 community license( agreement)? | ai meta com llama license | llama 2 is licensed under the llama 2 community license
LPPL-1.3c | latex project public license(( v| version)? 1 3c?)? | latex project org lppl | this work may be distributed and or modified under the conditions of the latex project public license
MIT | (the )?mit license | opensource org licenses? mit | permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
MIT-0 | mit no attribution( license)? | github com aws mit 0 | -
MPL-1.0 | mozilla public license( v| version)? ?1 0 | mozilla org mpl mpl 1 0 | -
MPL-1.1 | mozilla public license( v| version)? ?1 1 | mozilla org mpl mpl 1 1 | the contents of this file are subject to the mozilla public license version 1 1
MPL-2.0 | mozilla public license( v| version)? ?2( 0)? | mozilla org (en us )?mpl 2 0 | this source code form is subject to the terms of the mozilla public license
MS-PL | microsoft public license | opensource org licenses? ms pl | -
MS-RL | microsoft reciprocal license | opensource org licenses? ms rl | -
MulanPSL-2.0 | mulan (permissive software license|psl)(( v| version)? ?2)? | license coscl org cn mulanpsl2 | you can use this software according to the terms and conditions of the mulan psl
NCSA | university of illinois ncsa open source license | opensource org licenses? ncsa | neither the names? of the (llvm team|university of illinois).{0,80} nor the names of its contributors
ODbL-1.0 | open (data commons open )?database license(( v| version)? 1 0)? | opendatacommons org licenses odbl | this database is made available under the open database license
ODC-By-1.0 | open data commons attribution license(( v| version)? 1 0)? | opendatacommons org licenses by | -
OFL-1.1 | sil open font license(( v| version)? 1 1)? | scripts sil org ofl | this font software is licensed under the sil open font license
OGL-UK-3.0 | open government licen[cs]e(( v| version)? ?3( 0)?)? | nationalarchives gov uk doc open government licence | contains public sector information licensed under the open government licence
OpenSSL | openssl license | openssl org source license | this product includes software developed by the openssl project for use in the openssl toolkit
OSL-3.0 | open software license(( v| version)? 3 0)? | opensource org licenses? osl 3 0 | licensed under the open software license version 3 0
PDDL-1.0 | public domain dedication (and|&) license | opendatacommons org licenses pddl | -
PHP-3.01 | php license(( v| version)? 3 0?1)? | php net license 3 0?1 | this product includes php software freely available from
PolyForm-Noncommercial-1.0.0 | polyform noncommercial license( 1 0 0)? | polyformproject org licenses noncommercial | any noncommercial purpose is a permitted purpose
PostgreSQL | postgresql licen[cs]e | opensource org licenses? postgresql | in no event shall the university of california be liable to any party for direct indirect special incidental or consequential damages
PSF-2.0 | (python software foundation|psf) license(( v| version)? 2)? | docs python org license | this license agreement is between the python software foundation
QPL-1.0 | q public license(( v| version)? 1 0)? | opensource org licenses? qpl 1 0 | -
OpenRAIL-M | (bigscience )?(creativeml )?openrail( m)?( license)? | bigscience huggingface co blog the bigscience rail license | -
Ruby | ruby license | ruby lang org en about license txt | -
SSPL-1.0 | server side public license(( v| version)? 1)? | mongodb com licensing server side public license | if you make the functionality of the program or a modified version available to third parties as a service
UPL-1.0 | universal permissive license(( v| version)? 1 0)? | oss oracle com licenses upl | -
Unicode-DFS-2016 | unicode license agreement data files and software | unicode org copyright html | permission is hereby granted free of charge to any person obtaining a copy of the unicode data files
Unlicense | (the )?unlicense | unlicense org | this is free and unencumbered software released into the public domain
Vim | vim license | vimhelp org uganda txt | vim is charityware
W3C | w3c software (notice and )?license | w3 org consortium legal 2002 copyright software | -
WTFPL | (do what the fuck you want to public license|wtfpl) | wtfpl net | you just do what the fuck you want to
X11 | x11 license | xfree86 org 3 3 6 copyright2 html | except as contained in this notice the name of the x consortium shall not be used in advertising
Zlib | zlib( libpng)? license | zlib net zlib license html | altered source versions must be plainly marked as such and must not be misrepresented as being the original software
ZPL-2.1 | zope public license(( v| version)? 2 1)? | opensource org licenses? zpl 2 1 | -
"""

#: Phrases that name a family of licenses, whatever the version.
FAMILIES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
