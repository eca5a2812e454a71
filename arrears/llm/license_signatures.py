"""Signatures used for license detection.

A signature has a label, the keywords that every match must contain, and a regex that matches whole words. Text is
lowercased and punctuation is replaced with single spaces before matching, so "GPL-2.0" becomes "gpl 2 0".
"""

from typing import NamedTuple


class Signature(NamedTuple):
    """A rule with ``priority`` 0 to 100. Unlabeled rules only suppress others; ``binding`` ones are always reported."""

    label: str | None
    keywords: tuple[str, ...]
    regex: str
    priority: int
    binding: bool = False


# Macros expanded in the patterns below.
_PATTERN_MACROS = {
    "LICENSE": "licen[cs]e",
    "UNDER": "(?:licen[cs]ed|released|distributed|available|published|provided) under (?:the terms of )?(?:the |an? )?",
    "VERSION": "(?:version |v ?)?",
    "BY_FSF": "(?:as published by the free software foundation )?(?:either )?",
    "LATER": "(?:of the licen[cs]e )?or (?:at your option )?(?:any )?(?:later|newer|higher)(?: version)?",
    "GAP": "(?:[^ ]+ ){0,12}?",
    "NONCOMMERCIAL": "non ?commercial",
    "SHAREALIKE": "share ?alike",
    "NODERIVATIVES": "no ?deriv(?:s|atives|ative works)",
}

# False positives: statements that a license doesn't apply, and unrelated uses of license names.
_NEGATION_SIGNATURES = """
- | not under | not UNDER(?:gnu )?(?:[al]?gpl|mit|bsd|apache|mpl|isc)(?: LICENSE)?
- | longer under | no longer UNDER(?:gnu )?(?:[al]?gpl|mit|bsd|apache|mpl|isc)(?: LICENSE)?
- | not public under | not UNDER(?:gnu )?(?:lesser |affero )?general public LICENSE
- | not domain | not (?:yet )?(?:in|part of) the public domain
- | compatible | (?:[al]?gpl|bsd|mit) compatible|compatible with the (?:gnu )?[al]?gpl
- | incompatible | incompatible with the (?:gnu )?[al]?gpl
- | domain name | public domain name
"""

# SPDX identifiers and license URLs.
_SPDX_SIGNATURES = """
mit | spdx mit | spdx license identifier mit
mit-0 | spdx mit | spdx license identifier mit 0
apache-2 | spdx apache | spdx license identifier apache 2 0
apache-2-llvm | spdx llvm | spdx license identifier apache 2 0 with llvm exception
bsd-2-clause | spdx bsd | spdx license identifier bsd 2 clause
bsd-3-clause | spdx bsd | spdx license identifier bsd 3 clause
bsd-4-clause | spdx bsd | spdx license identifier bsd 4 clause
0bsd | spdx 0bsd | spdx license identifier 0bsd
isc | spdx isc | spdx license identifier isc
zlib | spdx zlib | spdx license identifier zlib
bsl-1.0 | spdx bsl | spdx license identifier bsl 1 0
busl-1.1 | spdx busl | spdx license identifier busl 1 1
gpl-2.0 | spdx gpl | spdx license identifier gpl 2 0(?: only)?
gpl-2.0-or-later | spdx gpl | spdx license identifier gpl 2 0 or later
gpl-3.0 | spdx gpl | spdx license identifier gpl 3 0(?: only)?
gpl-3.0-or-later | spdx gpl | spdx license identifier gpl 3 0 or later
lgpl-2.1 | spdx lgpl | spdx license identifier lgpl 2 1(?: only)?
lgpl-2.1-or-later | spdx lgpl | spdx license identifier lgpl 2 1 or later
lgpl-3.0 | spdx lgpl | spdx license identifier lgpl 3 0(?: only)?
lgpl-3.0-or-later | spdx lgpl | spdx license identifier lgpl 3 0 or later
agpl-3.0 | spdx agpl | spdx license identifier agpl 3 0(?: only)?
agpl-3.0-or-later | spdx agpl | spdx license identifier agpl 3 0 or later
mpl-2.0 | spdx mpl | spdx license identifier mpl 2 0
epl-2.0 | spdx epl | spdx license identifier epl 2 0
unlicense | spdx unlicense | spdx license identifier unlicense
cc0 | spdx cc0 | spdx license identifier cc0 1 0
mit | opensource mit | opensource org licenses? mit(?: license)?
bsd-2-clause | opensource bsd | opensource org licenses? bsd 2 clause
bsd-3-clause | opensource bsd | opensource org licenses? bsd 3 clause
isc | opensource isc | opensource org licenses? isc
apache-2 | apache org | apache org licenses license 2 0
gpl | gnu org gpl | gnu org (?:licenses|copyleft) gpl
gpl-2.0 | gnu org gpl | gnu org licenses (?:old licenses )?gpl 2 0
gpl-3.0 | gnu org gpl | gnu org licenses gpl 3 0
lgpl-2.1 | gnu org lgpl | gnu org licenses (?:old licenses )?lgpl 2 1
lgpl-3.0 | gnu org lgpl | gnu org licenses lgpl 3 0
agpl-3.0 | gnu org agpl | gnu org licenses agpl(?: 3 0)?
gfdl | gnu org fdl | gnu org (?:licenses|copyleft) fdl
mpl-2.0 | mozilla org | mozilla org (?:en us )?mpl 2 0
epl-1.0 | eclipse org | eclipse org legal epl v10
epl-2.0 | eclipse org | eclipse org legal epl (?:2 0|v20)
bsl-1.0 | boost org | boost org license 1 0
unlicense | unlicense org | unlicense org
wtfpl | wtfpl net | wtfpl net
ofl-1.1 | sil org | scripts sil org ofl
odbl | opendatacommons | opendatacommons org licenses odbl
odc-by | opendatacommons | opendatacommons org licenses by
pddl | opendatacommons | opendatacommons org licenses pddl
cc0 | creativecommons | creativecommons org publicdomain zero
public-domain | creativecommons | creativecommons org publicdomain mark
cc-by | creativecommons | creativecommons org licenses by
cc-by-sa | creativecommons | creativecommons org licenses by sa
cc-by-nd | creativecommons | creativecommons org licenses by nd
cc-by-nc | creativecommons | creativecommons org licenses by nc
cc-by-nc-sa | creativecommons | creativecommons org licenses by nc sa
cc-by-nc-nd | creativecommons | creativecommons org licenses by (?:nc nd|nd nc)
ogl-uk | nationalarchives | nationalarchives gov uk doc open government licence
"""

# Distinctive clauses from the license texts.
_CLAUSE_SIGNATURES = """
mit | hereby charge | permission is hereby granted free of charge to any person obtaining a copy of this software
mit | substantial portions | this permission notice shall be included in all copies or substantial portions
x11 | consortium advertising | the name of the x consortium shall not be used in advertising
ncsa | deal restriction | to deal with the software without restriction
isc | hereby fee | distribute this software for any purpose with or without fee is hereby granted
hpnd | hereby fee | this software and its documentation for any purpose (?:and )?without fee is hereby granted
postgresql | hereby fee | without fee and without a written agreement is hereby granted
bsd | redistribution binary | redistribution and use in source and binary forms with or without modification
bsd-3-clause | neither endorse | neither the names? of GAPmay be used to endorse or promote products
bsd-4-clause | advertising materials | all advertising materials mentioning features or use of this software
bsd-3-clause-clear | patent granted | no express or implied licenses to any party s patent rights are granted
apache-1.1 | apache developed | this product includes software developed by the apache software foundation
apache-2 | apache january | apache license version 2 0 january 2004
openssl | openssl developed | this product includes software developed by the openssl project
php | php freely | this product includes php(?: software)? freely available from
zlib | misrepresented | the origin of this software must not be misrepresented
bsl-1.0 | hereby organization | hereby granted free of charge to any person or organization obtaining a copy
json | evil | the software shall be used for good not evil
unlicense | unencumbered | this is free and unencumbered software released into the public domain
beerware | beer | you can buy me a beer in return
sqlite-blessing | blessing | in place of a legal notice here is a blessing
cc0 | waived neighboring | has waived all copyright and related or neighboring rights
mpl-2.0 | mozilla subject | source code form is subject to the terms of the mozilla public license v 2 0
mpl-1.1 | mozilla contents | contents of this file are subject to the mozilla public license version 1 1
cddl | contents distribution | contents of this file are subject to the terms of the common development and distribution
ofl-1.1 | font obtaining | to any person obtaining a copy of the font software
gfdl | invariant | with no invariant sections no front cover texts
fsfap | royalty medium | are permitted in any medium without royalty provided the copyright notice
fsful | unlimited foundation | the free software foundation gives unlimited permission to copy
unicode | unicode obtaining | obtaining a copy of the unicode data files
commons-clause | sell grant | the license does not grant to you the right to sell the software
elastic-2.0 | hosted managed | may not provide the software to third parties as a hosted or managed service
proprietary | copying prohibited | unauthori[sz]ed copying of this file GAPis strictly prohibited
all-rights-reserved | reproduced part | no part of this (?:[^ ]+ ){1,3}may be reproduced
"""

# Full license names and explicit license grants.
_NAME_SIGNATURES = """
mit | under mit | UNDERmit(?: LICENSE)?
mit | mit | (?:the )?mit (?:expat |x11 )?LICENSE
mit | mit | (?:licencia|licence) mit|unter der mit lizenz
mit | expat | expat LICENSE
mit-0 | mit attribution | (?:UNDER)?mit no attribution(?: LICENSE)?
x11 | x11 | x11 LICENSE
apache | apache | apache (?:software )?LICENSE
apache-1.1 | apache | apache (?:software )?LICENSE VERSION1 1
apache-2 | apache | apache (?:software )?LICENSE VERSION2(?: 0)?
apache-2 | apache | apache VERSION2(?: 0)? LICENSE
apache-2 | under apache | UNDERapache VERSION2(?: 0)?
apache-2 | apache | (?:licencia apache|licence apache|apache lizenz) (?:versión |VERSION)2(?: 0)?
bsd | bsd | bsd (?:style |like )?LICENSE
0bsd | bsd clause | (?:bsd zero clause|zero clause bsd)(?: LICENSE)?
bsd-2-clause | bsd clause | (?:bsd (?:2|two) clause|(?:2|two) clause bsd)(?: LICENSE)?
bsd-2-clause | simplified bsd | simplified bsd LICENSE
bsd-2-clause | freebsd | freebsd LICENSE
bsd-3-clause | bsd clause | (?:bsd (?:3|three) clause|(?:3|three) clause bsd)(?: LICENSE)?
bsd-3-clause | bsd | (?:new|modified|revised) bsd LICENSE
bsd-4-clause | bsd | (?:bsd 4 clause|4 clause bsd|original bsd) LICENSE
isc | isc | isc LICENSE
zlib | zlib | zlib (?:libpng )?LICENSE
bsl-1.0 | boost | boost software LICENSE
ncsa | ncsa | ncsa open source LICENSE
postgresql | postgresql | postgresql LICENSE
psf | python foundation | python software foundation LICENSE
psf | psf | psf LICENSE
php | php | php LICENSE
ruby | ruby | ruby LICENSE
vim | vim | vim LICENSE
openssl | openssl | openssl LICENSE
openldap | openldap | openldap public LICENSE
zpl | zope | zope public LICENSE
w3c | w3c | w3c (?:software |document )(?:and document )?(?:notice and )?LICENSE
unicode | unicode | unicode (?:inc )?LICENSE
upl | permissive | universal permissive LICENSE
blueoak | oak | blue oak model LICENSE
mulanpsl | mulan | mulan (?:permissive software LICENSE|psl)
ecl | educational | educational community LICENSE
afl | academic | academic free LICENSE
osl | open software | open software LICENSE
artistic | artistic | artistic LICENSE VERSION1(?: 0)?|perl artistic LICENSE
artistic-2.0 | artistic | artistic LICENSE VERSION2(?: 0)?
perl | perl itself | under the same terms as perl(?: 5)? itself
gpl | general public | (?:gnu )?general public LICENSE
gpl-1.0 | general public | (?:gnu )?general public LICENSE BY_FSFVERSION1(?: 0)?
gpl-2.0 | general public | (?:gnu )?general public LICENSE (?:gpl )?BY_FSFVERSION2(?: 0)?
gpl-2.0 | general public | version 2(?: 0)? of the gnu general public LICENSE
gpl-2.0-or-later | general public | (?:gnu )?general public LICENSE (?:gpl )?BY_FSFVERSION2(?: 0)? LATER
gpl-3.0 | general public | (?:gnu )?general public LICENSE (?:gpl )?BY_FSFVERSION3(?: 0)?
gpl-3.0 | general public | version 3(?: 0)? of the gnu general public LICENSE
gpl-3.0-or-later | general public | (?:gnu )?general public LICENSE (?:gpl )?BY_FSFVERSION3(?: 0)? LATER
gpl | publique | licence publique générale(?: gnu)?
gpl | licencia general | licencia pública general(?: de gnu)?
lgpl | general public | (?:gnu )?(?:lesser|library) general public LICENSE
lgpl-2.0 | library public | (?:gnu )?library general public LICENSE BY_FSFVERSION2(?: 0)?
lgpl-2.1 | lesser | (?:gnu )?lesser general public LICENSE (?:lgpl )?BY_FSFVERSION2 1
lgpl-2.1-or-later | lesser | (?:gnu )?lesser general public LICENSE (?:lgpl )?BY_FSFVERSION2 1 LATER
lgpl-3.0 | lesser | (?:gnu )?lesser general public LICENSE (?:lgpl )?BY_FSFVERSION3(?: 0)?
lgpl-3.0-or-later | lesser | (?:gnu )?lesser general public LICENSE (?:lgpl )?BY_FSFVERSION3(?: 0)? LATER
agpl | affero | (?:gnu )?affero (?:general public LICENSE|gpl)
agpl-3.0 | affero | (?:gnu )?affero general public LICENSE (?:agpl )?BY_FSFVERSION3(?: 0)?
agpl-3.0-or-later | affero | (?:gnu )?affero general public LICENSE (?:agpl )?BY_FSFVERSION3(?: 0)? LATER
gfdl | free documentation | (?:gnu )?free documentation LICENSE
gfdl-1.2 | free documentation | (?:gnu )?free documentation LICENSE VERSION1 2
gfdl-1.3 | free documentation | (?:gnu )?free documentation LICENSE VERSION1 3
gfdl | dokumentation | gnu lizenz für freie dokumentation
classpath-exception | classpath | classpath exception
gcc-exception | gcc runtime | gcc runtime library exception
mpl | mozilla | mozilla public LICENSE
mpl-1.1 | mozilla | mozilla public LICENSE (?:mpl )?VERSION1 1
mpl-2.0 | mozilla | mozilla public LICENSE (?:mpl )?VERSION2(?: 0)?
npl | netscape | netscape public LICENSE
epl | eclipse | eclipse public LICENSE
epl-1.0 | eclipse | eclipse public LICENSE (?:epl )?VERSION1(?: 0)?
epl-2.0 | eclipse | eclipse public LICENSE (?:epl )?VERSION2(?: 0)?
bsd-3-clause | eclipse | eclipse distribution LICENSE
cpl | common public | common public LICENSE
cpal | common attribution | common public attribution LICENSE
cddl | common development | common development and distribution LICENSE
ipl | ibm | ibm public LICENSE
apsl | apple | apple public source LICENSE
ms-pl | microsoft | microsoft public LICENSE
ms-rl | microsoft | microsoft reciprocal LICENSE
qpl | q public | q public LICENSE
rpl | reciprocal | reciprocal public LICENSE
sleepycat | sleepycat | sleepycat (?:public )?LICENSE
nasa | nasa | nasa open source agreement
eupl | european | european union public LICENSE
eupl-1.2 | european | european union public LICENSE (?:eupl )?VERSION1 2
cecill | cecill | (?:licence )?cecill(?: LICENSE)?
cecill-b | cecill | (?:licence )?cecill b(?: LICENSE)?
cecill-c | cecill | (?:licence )?cecill c(?: LICENSE)?
lppl | latex | latex project public LICENSE
ofl-1.1 | font | (?:sil )?open font LICENSE
ufl | ubuntu | ubuntu font LICENSE
cern-ohl | cern | cern (?:open hardware LICENSE|ohl)
sspl | server side | server side public LICENSE
busl-1.1 | business source | business source LICENSE
elastic-2.0 | elastic | elastic LICENSE VERSION2(?: 0)?
fsl | functional | functional source LICENSE
commons-clause | commons clause | commons clause
polyform-noncommercial | polyform | polyform NONCOMMERCIAL
polyform-shield | polyform | polyform shield
prosperity | prosperity | prosperity public LICENSE
hippocratic | hippocratic | hippocratic LICENSE
openrail | rail | open rail(?: m)? LICENSE
openrail | openrail | openrail(?: m)?
unlicense | unlicense | the unlicense
beerware | beer ware | beer ware LICENSE
cc | creative commons | creative commons(?: LICENSE)?
cc0 | creative commons | creative commons (?:zero|cc0)(?: 1 0)?
cc0 | cc0 | cc0 1 0(?: universal)?(?: public domain dedication)?
cc-by | commons attribution | creative commons attribution
cc-by-sa | attribution | (?:creative commons )?attribution SHAREALIKE
cc-by-nd | attribution | (?:creative commons )?attribution NODERIVATIVES
cc-by-nc | attribution | (?:creative commons )?attribution NONCOMMERCIAL
cc-by-nc-sa | attribution | (?:creative commons )?attribution NONCOMMERCIAL SHAREALIKE
cc-by-nc-nd | attribution | (?:creative commons )?attribution NONCOMMERCIAL NODERIVATIVES
cc-by | namensnennung | creative commons (?:lizenz )?namensnennung
cc-by-sa | namensnennung | (?:creative commons (?:lizenz )?)?namensnennung weitergabe unter gleichen bedingungen
cc-by-nc | namensnennung | (?:creative commons (?:lizenz )?)?namensnennung nicht ?kommerziell
cc-by-nd | namensnennung | (?:creative commons (?:lizenz )?)?namensnennung keine bearbeitung(?:en)?
cc-by-sa | partage | (?:creative commons )?attribution partage dans les mêmes conditions
cc-by-nc | commerciale | (?:creative commons )?attribution pas d[ ’]utilisation commerciale
cc-by-nd | attribution pas | (?:creative commons )?attribution pas de modification
cc-by | commons | creative commons (?:atribución|reconocimiento)
cc-by-sa | compartirigual | (?:creative commons )?(?:atribución|reconocimiento) compartirigual
cc-by-nc | nocomercial | (?:creative commons )?(?:atribución|reconocimiento) nocomercial
cc-by-nd | sinderivadas | (?:creative commons )?(?:atribución|reconocimiento) sinderivadas
cc-by | cc | cc by (?:[1-4] [05]|LICENSE)
cc-by-sa | cc sa | cc by sa
cc-by-nd | cc nd | cc by nd
cc-by-nc-sa | cc nc sa | cc by nc sa
cc-by-nc-nd | cc nc nd | cc by nc nd
free-art | art | free art LICENSE|licence art libre
odbl | database | open database LICENSE
odc-by | data commons | open data commons attribution LICENSE
pddl | dedication | public domain dedication (?:and )?LICENSE
cdla-permissive | community permissive | community data LICENSE agreement permissive
cdla-sharing | community sharing | community data LICENSE agreement sharing
ogl-uk | government | open government LICENSE
ogl-canada | government canada | open government LICENSE canada
etalab | ouverte | licence ouverte
dl-de | datenlizenz | datenlizenz deutschland
public-domain | domain | (?:released|placed|dedicated|is|are) (?:in|into|to) the public domain
public-domain | domaine | dans le domaine public
public-domain | dominio | (?:en el|de) dominio público
public-domain | gemeinfrei | (?:ist|sind) gemeinfrei
proprietary | proprietary confidential | proprietary and confidential|confidential and proprietary
"""

# Always reported, even when part of a longer license name or a negation.
_ALWAYS_REPORTED_SIGNATURES = """
mit | mit license | under the mit license
apache-2 | apache license | apache license version 2
cc-by-nc | cc nc | cc by nc
"""

# Rights-reserved notices and usage restrictions.
_RIGHTS_RESERVED_SIGNATURES = """
all-rights-reserved | reserved | all rights reserved
all-rights-reserved | vorbehalten | alle rechte vorbehalten
all-rights-reserved | droits | tous droits r[ée]serv[ée]s
all-rights-reserved | derechos | todos los derechos reservados
all-rights-reserved | diritti | tutti i diritti (?:sono )?riservati
all-rights-reserved | direitos | todos os direitos reservados
all-rights-reserved | voorbehouden | alle rechten voorbehouden
proprietary | agreement user | end user LICENSE agreement
non-commercial | only | for (?:personal (?:and )?)?NONCOMMERCIAL (?:use|purposes) only
non-commercial | commercial | not for commercial use|commercial use is (?:not permitted|prohibited)
research-only | research only | for (?:academic )?research (?:use|purposes) only
no-redistribution | redistributed | may not be (?:published broadcast rewritten or )?redistributed
no-mining | mining | text and data mining GAP(?:reserved|prohibited)
"""

# Bare abbreviations, which may only mention a license rather than grant it.
_MENTION_SIGNATURES = """
gpl | gpl | (?:gnu )?gpl
gpl-2.0 | gpl | (?:gnu )?gpl VERSION2(?: 0)?
gpl-2.0 | gplv2 | gplv2
gpl-2.0-or-later | gplv2 | gplv2 LATER
gpl-2.0-or-later | gpl | (?:gnu )?gpl VERSION2(?: 0)? LATER
gpl-3.0 | gpl | (?:gnu )?gpl VERSION3(?: 0)?
gpl-3.0 | gplv3 | gplv3
gpl-3.0-or-later | gplv3 | gplv3 LATER
gpl-3.0-or-later | gpl | (?:gnu )?gpl VERSION3(?: 0)? LATER
lgpl | lgpl | lgpl
lgpl-2.1 | lgpl | lgpl VERSION2 1
lgpl-2.1 | lgplv2 | lgplv2 1
lgpl-3.0 | lgpl | lgpl VERSION3(?: 0)?
lgpl-3.0 | lgplv3 | lgplv3
agpl | agpl | agpl
agpl-3.0 | agpl | agpl VERSION3(?: 0)?
agpl-3.0 | agplv3 | agplv3
gfdl | gfdl | gfdl
mpl-1.1 | mpl | mpl VERSION1 1
mpl-2.0 | mpl | mpl VERSION2(?: 0)?
epl-1.0 | epl | epl VERSION1 0
epl-2.0 | epl | epl VERSION2 0
cddl | cddl | cddl
eupl | eupl | eupl
sspl | sspl | sspl
odbl | odbl | odbl
cc0 | cc0 | cc0
wtfpl | wtfpl | wtfpl
mit | mit licensed | mit licensed
bsd | bsd licensed | bsd licensed
apache | apache licensed | apache licensed
public-domain | domain | public domain
"""


def parse_signatures(
    lines: str, priority: int, binding: bool = False
) -> list[Signature]:
    """Parse "label | keywords | regex" lines into signatures. The label "-" is parsed as None."""
    signatures = []
    for line in lines.strip().splitlines():
        label, keywords, regex = line.split(" | ")
        for macro, expansion in _PATTERN_MACROS.items():
            regex = regex.replace(macro, expansion)
        signatures.append(
            Signature(
                None if label == "-" else label,
                tuple(keywords.split()),
                regex,
                priority,
                binding,
            )
        )
    return signatures


SIGNATURES = (
    *parse_signatures(_NEGATION_SIGNATURES, 100),
    *parse_signatures(_SPDX_SIGNATURES, 95),
    *parse_signatures(_CLAUSE_SIGNATURES, 90),
    *parse_signatures(_NAME_SIGNATURES, 80),
    *parse_signatures(_ALWAYS_REPORTED_SIGNATURES, 80, binding=True),
    *parse_signatures(_RIGHTS_RESERVED_SIGNATURES, 60),
    *parse_signatures(_MENTION_SIGNATURES, 40),
)
