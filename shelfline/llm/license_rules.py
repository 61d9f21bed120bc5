"""Signatures of licenses and rights notices, from the surest to the vaguest.

Each line is a rule: the label it gives, a keyword without which it can't
match, and a regular expression. Texts are matched as lower-case words joined
by one space, so ``Apache-2.0`` reads ``apache 2 0``. ``~`` before a number stands
for "version", "v" or nothing. Of two rules that match in
the same place, the one further up counts.
"""

from __future__ import annotations

#: Machine-readable tags.
TAGS = r"""
apache-2.0    | spdx | spdx license identifier apache 2 0
mit           | spdx | spdx license identifier mit
mit-0         | spdx | spdx license identifier mit 0
bsd-2-clause  | spdx | spdx license identifier bsd 2 clause
bsd-3-clause  | spdx | spdx license identifier bsd 3 clause
0bsd          | spdx | spdx license identifier 0bsd
isc           | spdx | spdx license identifier isc
gpl-2.0-later | spdx | spdx license identifier gpl 2 0 or later
gpl-2.0-only  | spdx | spdx license identifier gpl 2 0( only)?
gpl-3.0-later | spdx | spdx license identifier gpl 3 0 or later
gpl-3.0-only  | spdx | spdx license identifier gpl 3 0( only)?
lgpl-2.1      | spdx | spdx license identifier lgpl 2 1( only| or later)?
lgpl-3.0      | spdx | spdx license identifier lgpl 3 0( only| or later)?
agpl-3.0      | spdx | spdx license identifier agpl 3 0( only| or later)?
mpl-2.0       | spdx | spdx license identifier mpl 2 0
epl-2.0       | spdx | spdx license identifier epl 2 0
eupl-1.2      | spdx | spdx license identifier eupl 1 2
bsl-1.0       | spdx | spdx license identifier bsl 1 0
busl-1.1      | spdx | spdx license identifier busl 1 1
unlicense     | spdx | spdx license identifier unlicense
zlib          | spdx | spdx license identifier zlib
wtfpl         | spdx | spdx license identifier wtfpl
cc0-1.0       | spdx | spdx license identifier cc0 1 0
cc-by-4.0     | spdx | spdx license identifier cc by 4 0
cc-by-sa-4.0  | spdx | spdx license identifier cc by sa 4 0
other-tagged  | spdx | spdx license identifier( \S+){1,5}
"""

#: Sentences that only one license has.
SENTENCES = r"""
apache-2.0    | apache                | licensed under the apache license version 2 0( the license)?
apache-2.0    | compliance            | you may not use this file except in compliance with the license
apache-2.0    | contributor           | each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free
mit           | hereby granted        | permission is hereby granted free of charge to any person obtaining a copy of this software
mit           | substantial           | copyright notice and this permission notice shall be included in all copies or substantial portions
isc           | permission            | permission to use copy modify and( or)? distribute this software for any purpose with or without fee is hereby granted
bsd           | redistribut           | redistribution and use in source and binary forms with or without modification are permitted
bsd-3-clause  | endorse               | neither the names? of .{1,80} may be used to endorse or promote products derived from this software
bsd-4-clause  | advertising materials | all advertising materials mentioning features or use of this software must display
gpl-2.0-later | general public li     | gnu general public license .{0,80}either version 2 of the license or at your option any later version
gpl-3.0-later | general public li     | gnu general public license .{0,80}either version 3 of the license or at your option any later version
lgpl-2.1      | lesser general        | gnu lesser general public license .{0,80}either version 2 1 of the license
lgpl-3.0      | lesser general        | gnu lesser general public license .{0,80}either version 3 of the license
agpl-3.0      | affero                | gnu affero general public license .{0,80}either version 3 of the license
gpl-2.0       | june 1991             | gnu general public license version 2 june 1991
gpl-3.0       | june 2007             | gnu general public license version 3 29 june 2007
agpl-3.0      | november 2007         | gnu affero general public license version 3 19 november 2007
mpl-2.0       | mozilla               | this source code form is subject to the terms of the mozilla public license v 2 0
mpl-1.1       | mozilla               | subject to the mozilla public license version 1 1
epl-2.0       | eclipse               | made available under the terms of the eclipse public license( v)? 2 0
epl-1.0       | eclipse               | made available under the terms of the eclipse public license( v)? 1 0
cddl-1.0      | subject to            | subject to the terms of the common development and distribution license
unlicense     | unencumber            | this is free and unencumbered software released into the public domain
wtfpl         | fuck                  | you just do what the fuck you want to
zlib          | misrepresen           | the origin of this software must not be misrepresented you must not claim
bsl-1.0       | object code           | executable object code generated by a source language processor
postgresql    | written agreement     | permission to use .{1,60} without fee and without a written agreement is hereby granted
beerware      | beer                  | if we meet some day .{0,60} you can buy me a beer in return
cc0-1.0       | waived                | has waived all copyright and related or neighboring rights
cc-by-sa      | you may share         | you may share .{0,60} under the same license as the original
cc-licensed   | commons               | this work is licensed under a creative commons
gfdl          | invariant             | with no invariant sections no front cover texts and no back cover texts
ofl-1.1       | font software         | this font software is licensed under the sil open font license
artistic-2.0  | standard version      | distribute verbatim copies of the source form of the standard version
busl-1.1      | production use        | the licensor hereby grants you the right to copy modify .{0,80} make non production use
sspl-1.0      | as a service          | make the functionality of the program .{0,40} available to third parties as a service
"""

#: Addresses of license texts.
ADDRESSES = r"""
apache-2.0      | apache              | apache org licenses license 2 0
apache-1.1      | apache              | apache org licenses license 1 1
mit             | opensource org      | opensource org licen[cs]es? mit( license)?
bsd-3-clause    | opensource org      | opensource org licen[cs]es? bsd 3 clause
bsd-2-clause    | opensource org      | opensource org licen[cs]es? bsd 2 clause
isc             | opensource org      | opensource org licen[cs]es? isc
artistic-2.0    | opensource org      | opensource org licen[cs]es? artistic( license)? 2 0
osi-listed      | opensource org      | opensource org licen[cs]es? \S+
gpl-2.0         | gnu org             | gnu org licenses (old licenses )?gpl 2 0
gpl-3.0         | gnu org             | gnu org licenses gpl 3 0
lgpl-2.1        | gnu org             | gnu org licenses (old licenses )?lgpl 2 1
lgpl-3.0        | gnu org             | gnu org licenses lgpl 3 0
agpl-3.0        | gnu org             | gnu org licenses agpl 3 0
gfdl            | gnu org             | gnu org (copyleft fdl|licenses fdl( 1 \d)?)
gpl-any         | gnu org             | gnu org (copyleft|licenses) l?gpl
mpl-2.0         | mozilla             | mozilla org (en us )?mpl 2 0
mpl-1.1         | mozilla             | mozilla org mpl mpl 1 1
epl-2.0         | eclipse             | eclipse org legal epl (2 0|v20)
epl-1.0         | eclipse             | eclipse org legal epl v10
bsl-1.0         | boost               | boost org license 1 0
unlicense       | unlicense           | unlicense org
wtfpl           | wtfpl               | wtfpl net
ofl-1.1         | scripts             | scripts sil org ofl
cc0-1.0         | publicdom           | creativecommons org publicdomain zero 1 0
public-domain   | publicdom           | creativecommons org publicdomain mark 1 0
cc-by-nc-nd-4.0 | creativecommons org | creativecommons org licenses by nc nd 4 0
cc-by-nc-nd-3.0 | creativecommons org | creativecommons org licenses by nc nd 3 0
cc-by-nc-sa-4.0 | creativecommons org | creativecommons org licenses by nc sa 4 0
cc-by-nc-sa-3.0 | creativecommons org | creativecommons org licenses by nc sa 3 0
cc-by-nc-4.0    | creativecommons org | creativecommons org licenses by nc 4 0
cc-by-nc-3.0    | creativecommons org | creativecommons org licenses by nc 3 0
cc-by-nd-4.0    | creativecommons org | creativecommons org licenses by nd 4 0
cc-by-nd-3.0    | creativecommons org | creativecommons org licenses by nd 3 0
cc-by-sa-4.0    | creativecommons org | creativecommons org licenses by sa 4 0
cc-by-sa-3.0    | creativecommons org | creativecommons org licenses by sa 3 0
cc-by-sa-2.5    | creativecommons org | creativecommons org licenses by sa 2 5
cc-by-4.0       | creativecommons org | creativecommons org licenses by 4 0
cc-by-3.0       | creativecommons org | creativecommons org licenses by 3 0
cc-by-2.0       | creativecommons org | creativecommons org licenses by 2 0
cc-licensed     | creativecommons org | creativecommons org licenses \S+
odbl-1.0        | opendatacommons     | opendatacommons org licenses odbl
odc-by-1.0      | opendatacommons     | opendatacommons org licenses by
pddl-1.0        | opendatacommons     | opendatacommons org licenses pddl
ogl-uk-3.0      | nationala           | nationalarchives gov uk doc open government licence version 3
"""

#: Full names and their usual short forms, with a version where one is given.
NAMES = r"""
apache-2.0      | apache                | apache( software)? licen[cs]e ~2( 0)?
apache-2.0      | apache                | apache 2( 0)?( licen[cs]ed?)
apache-1.1      | apache                | apache( software)? licen[cs]e ~1 1
apache          | apache                | apache( software)? licen[cs]e
mit-0           | attribution           | mit no attribution( licen[cs]e)?
mit             | mit licen             | (the )?mit licen[cs]ed?
mit             | expat licen           | expat licen[cs]e
bsd-2-clause    | bsd                   | (bsd (2|two) clause|(2|two) clause bsd)( licen[cs]e)?
bsd-2-clause    | bsd                   | (simplified|freebsd) bsd licen[cs]e
bsd-3-clause    | bsd                   | (bsd (3|three) clause|(3|three) clause bsd)( licen[cs]e)?
bsd-3-clause    | bsd                   | (new|revised|modified) bsd licen[cs]e
bsd-4-clause    | bsd                   | ((4|four) clause|original) bsd( licen[cs]e)?
0bsd            | bsd                   | (zero clause bsd|0bsd)( licen[cs]e)?
bsd             | bsd                   | bsd( style)? licen[cs]e
isc             | isc licen             | isc licen[cs]e
agpl-3.0        | affero                | (gnu )?affero general public licen[cs]e ~3( 0)?( or( any)? later)?
agpl            | affero                | (gnu )?affero general public licen[cs]e
agpl-3.0        | agpl                  | (gnu )?agpl ?v?( version)? ?3( 0)?( or( any)? later)?
agpl            | agpl                  | (gnu )?agpl
lgpl-2.1        | lesser general        | (gnu )?lesser general public licen[cs]e ~2 1( or( any)? later)?
lgpl-3.0        | lesser general        | (gnu )?lesser general public licen[cs]e ~3( 0)?( or( any)? later)?
lgpl            | lesser general        | (gnu )?lesser general public licen[cs]e
lgpl-2.0        | library general       | (gnu )?library general public licen[cs]e( or( any)? later)?
lgpl-2.1        | lgpl                  | (gnu )?lgpl ?v?( version)? ?2 1( or( any)? later)?
lgpl-3.0        | lgpl                  | (gnu )?lgpl ?v?( version)? ?3( 0)?( or( any)? later)?
lgpl            | lgpl                  | (gnu )?lgpl
gpl-2.0-later   | general public li     | (gnu )?general public licen[cs]e ~2( 0)? or( any)? later
gpl-3.0-later   | general public li     | (gnu )?general public licen[cs]e ~3( 0)? or( any)? later
gpl-2.0         | general public li     | (gnu )?general public licen[cs]e ~2( 0)?
gpl-3.0         | general public li     | (gnu )?general public licen[cs]e ~3( 0)?
gpl-2.0-later   | gpl                   | (gnu )?gpl ?v?( version)? ?2( 0)? or( any)? later
gpl-3.0-later   | gpl                   | (gnu )?gpl ?v?( version)? ?3( 0)? or( any)? later
gpl-2.0         | gpl                   | (gnu )?gpl ?v?( version)? ?2( 0)?
gpl-3.0         | gpl                   | (gnu )?gpl ?v?( version)? ?3( 0)?
gpl             | gpl                   | (gnu )?gpl( licen[cs]ed?)?
gfdl            | free doc              | (gnu )?free documentation licen[cs]e( ~1 \d)?
gfdl            | gfdl                  | gfdl
mpl-2.0         | mozilla               | mozilla public licen[cs]e ~2( 0)?
mpl-1.1         | mozilla               | mozilla public licen[cs]e ~1 1
mpl             | mozilla               | mozilla public licen[cs]e
mpl-2.0         | mpl                   | mpl ?v? ?2( 0)?
epl-2.0         | eclipse               | eclipse public licen[cs]e ~2( 0)?
epl-1.0         | eclipse               | eclipse public licen[cs]e ~1( 0)?
epl             | eclipse               | eclipse public licen[cs]e
edl-1.0         | eclipse               | eclipse distribution licen[cs]e
cddl-1.0        | common dev            | common development and distribution licen[cs]e
cddl-1.0        | cddl                  | cddl( 1 0)?
cpl-1.0         | common pub            | common public licen[cs]e
eupl-1.2        | european union public | european union public licen[cs]e ~1 2
eupl            | european union public | european union public licen[cs]e
cecill          | cecill                | cecill( b| c)?( 2 \d)?( licen[cs]e)?
bsl-1.0         | boost                 | boost software licen[cs]e( ~1 0)?
busl-1.1        | business source       | business source licen[cs]e( ~1 1)?
sspl-1.0        | server side           | server side public licen[cs]e
elastic-2.0     | elastic licen         | elastic licen[cs]e( ~2( 0)?)?
polyform        | polyform              | polyform( \S+){0,2} licen[cs]e
commons-clause  | commons               | commons clause( licen[cs]e)?( condition)?
artistic-2.0    | artistic              | artistic licen[cs]e ~2( 0)?
artistic        | artistic              | artistic licen[cs]e
perl            | perl itself           | same terms as perl itself
python-2.0      | python software       | python software foundation licen[cs]e( version 2)?
php-3.01        | php licen             | php licen[cs]e( ~3 01)?
ruby            | ruby licen            | ruby licen[cs]e
postgresql      | postgres              | postgresql licen[cs]e
openssl         | openssl               | openssl licen[cs]e
curl            | curl licen            | curl licen[cs]e
zlib            | zlib                  | zlib( libpng)? licen[cs]e
x11             | x11 licen             | x11 licen[cs]e
w3c             | w3c                   | w3c software( notice)?( and)?( document)? licen[cs]e
unicode         | unicode               | unicode( data files)?( and software)? licen[cs]e( agreement)?
json            | good not evil         | shall be used for good not evil
ms-pl           | microsoft             | microsoft public licen[cs]e
ms-rl           | microsoft             | microsoft reciprocal licen[cs]e
ofl-1.1         | sil                   | sil open font licen[cs]e( ~1 1)?
ofl-1.1         | open font             | open font licen[cs]e
unlicense       | unlicense             | the unlicense
wtfpl           | wtfpl                 | wtfpl
openrail        | openrail              | (creativeml )?openrail( m)?( licen[cs]e)?
llama           | community licen       | llama( \d)? community licen[cs]e( agreement)?
cc0-1.0         | cc0                   | cc0( 1 0)?( universal)?
cc0-1.0         | cc zero               | cc zero
cc-by-nc-nd-4.0 | cc by                 | cc by nc nd 4 0
cc-by-nc-sa-4.0 | cc by                 | cc by nc sa 4 0
cc-by-nc-4.0    | cc by                 | cc by nc 4 0
cc-by-nd-4.0    | cc by                 | cc by nd 4 0
cc-by-sa-4.0    | cc by                 | cc by sa 4 0
cc-by-sa-3.0    | cc by                 | cc by sa 3 0
cc-by-4.0       | cc by                 | cc by 4 0
cc-by-3.0       | cc by                 | cc by 3 0
cc-by-nc-nd     | cc by                 | cc by nc nd
cc-by-nc-sa     | cc by                 | cc by nc sa
cc-by-nc        | cc by                 | cc by nc
cc-by-nd        | cc by                 | cc by nd
cc-by-sa        | cc by                 | cc by sa
cc-by-nc-nd     | commons               | creative commons attribution non ?commercial no ?deriv(ative)?s( works)?
cc-by-nc-sa     | commons               | creative commons attribution non ?commercial share ?alike
cc-by-nc        | commons               | creative commons attribution non ?commercial
cc-by-nd        | commons               | creative commons attribution no ?deriv(ative)?s( works)?
cc-by-sa-4.0    | commons               | creative commons attribution share ?alike 4 0
cc-by-sa        | commons               | creative commons attribution share ?alike
cc-by-4.0       | commons               | creative commons attribution 4 0
cc-by           | commons               | creative commons attribution
cc-licensed     | commons               | creative commons( licen[cs]ed?)?
odbl-1.0        | open database         | open database licen[cs]e
odbl-1.0        | odbl                  | odbl( 1 0)?
odc-by-1.0      | open data             | open data commons attribution licen[cs]e
cdla-permissive | community data        | community data licen[cs]e agreement permissive
cdla-sharing    | community data        | community data licen[cs]e agreement sharing
ogl-uk-3.0      | open gov              | open government licen[cs]e ~3( 0)?
ogl             | open gov              | open government licen[cs]e
gpl             | general public li     | (gnu )?general public licen[cs]e
cc-by           | cc by                 | cc by
"""

#: Statements about rights that name no license.
NOTICES = r"""
public-domain      | public dom         | (released|placed|dedicated|donated) (in ?to|in|to) the public domain
public-domain      | public dom         | (is|are) in the public domain
public-domain      | gemeinfrei         | gemeinfrei
public-domain      | domaine public     | (dans le|du) domaine public
public-domain      | dominio p          | (de|en el) dominio público
no-reuse           | written permission | without (the )?(prior |express )+written permission( of the (publisher|author|owner))?
no-reuse           | reproduc           | no part of this (publication|book|work|site|document) may be reproduced
no-reuse           | in whole           | (reproduction|redistribution) in whole or in part (is )?(strictly )?(prohibited|forbidden)
no-reuse           | verviel            | vervielfältigung( und verbreitung)?( \S+){0,3} nur mit( \S+)? genehmigung
no-reuse           | interdite          | (toute )?reproduction( même partielle)?( est)? interdite
no-reuse           | prohibida          | prohibida (su|la) reproducción( total o parcial)?
non-commercial     | commercial         | for (personal and )?non ?commercial (use|purposes)( only)?
non-commercial     | personal use       | for (your )?personal use only
confidential       | confidential       | (strictly |proprietary and )confidential
proprietary        | proprietary        | proprietary (licen[cs]e|software)
end-user-agreement | end user           | end user licen[cs]e agreement
shareware          | shareware          | (this|as) shareware
freeware           | freeware           | (this|as) freeware
used-by-permission | permission         | (used|reprinted|reproduced) (by|with)( kind)? permission( of| from)?
reserved           | rights reserved    | (some|all) rights reserved
reserved           | rechte             | alle rechte vorbehalten
reserved           | tous droits        | tous droits réservés
reserved           | derechos           | (todos los )?derechos reservados
copyright-notice   | copyright          | copyright( c| ©)? (19|20)\d\d( (19|20)\d\d)?
copyright-notice   | ©                  | © (19|20)\d\d( (19|20)\d\d)?
terms-apply        | licen              | licensed under( the)?( terms of)?( the)?
see-license        | licen              | see( the)?( file)? licen[cs]e( txt| md)?( file)?( for( more)? details)?
"""

#: All rules with how sure a match makes that a license or notice applies, in order of priority.
RULES = ((TAGS, 1.0), (SENTENCES, 0.95), (ADDRESSES, 0.9), (NAMES, 0.8), (NOTICES, 0.5))
