"""License and copyright notice signatures, based on their published names, URLs and text.

Each pattern is a regular expression matched against lowercase words joined by single spaces, so ``CC BY-NC 4.0`` is
normalized to ``cc by nc 4 0``. A pattern starts with a literal keyword and is only evaluated where that keyword occurs.
"""

from enum import IntEnum
from typing import NamedTuple


class Evidence(IntEnum):
    """Match confidence as a percentage. When matches overlap, the higher confidence takes precedence."""

    HINT = 20
    FAMILY = 50
    NAME = 70
    VERSION = 85
    ADDRESS = 90
    WORDING = 95
    TAG = 99
    DENIAL = 100


class Rule(NamedTuple):
    """Maps a ``pattern`` to a ``label``. A rule without a label only suppresses overlapping matches."""

    label: str | None
    evidence: Evidence
    pattern: str

    @property
    def keyword(self) -> str:
        return self.pattern.partition(" ")[0].partition("(")[0]


# These phrases are always counted and labelled, even inside a higher-confidence match.
BASE_RULES = (
    Rule("cc-by", Evidence.FAMILY, "cc by"),
    Rule("gpl", Evidence.FAMILY, "general public license"),
    Rule("reserved", Evidence.FAMILY, "all rights reserved"),
)

_PATTERN_FRAGMENTS = {
    "LICENSE": "licen[cs]e",
    "VERSION": "(version |ver |v ?)?",
    "PUBLISHED": "(as published by the free software foundation )?(either )?",
    "NONCOMMERCIAL": "non ?commercial",
    "SHAREALIKE": "share ?alike",
    "NODERIVATIVES": "no ?deriv(s|atives|ative works)",
    "YEAR": "(19|20)[0-9]{2}",
    "WORD": "[^ ]+",
}

# One rule per line: a label followed by a pattern. Uppercase words are placeholders for _PATTERN_FRAGMENTS.
_SIGNATURES = {
    Evidence.DENIAL: """
        -               not (licen[cs]ed|released|distributed|available|published) under (the |a |an )?(gnu )?WORD
        -               unlike (the )?(gnu )?(gpl|mit|bsd|apache|general public)
        -               incompatible with (the )?(gnu )?(gpl|lgpl|agpl|general public)
        -               not (yet )?in the public domain
    """,
    Evidence.TAG: """
        0bsd            spdx LICENSE identifier 0bsd
        agpl-3.0        spdx LICENSE identifier agpl 3 0( only| or later)?
        apache-2.0      spdx LICENSE identifier apache 2 0
        artistic-2.0    spdx LICENSE identifier artistic 2 0
        bsd-2-clause    spdx LICENSE identifier bsd 2 clause
        bsd-3-clause    spdx LICENSE identifier bsd 3 clause
        bsl-1.0         spdx LICENSE identifier bsl 1 0
        busl-1.1        spdx LICENSE identifier busl 1 1
        cc0             spdx LICENSE identifier cc0 1 0
        epl-2.0         spdx LICENSE identifier epl 2 0
        gpl-2.0         spdx LICENSE identifier gpl 2 0( only| or later)?
        gpl-3.0         spdx LICENSE identifier gpl 3 0( only| or later)?
        isc             spdx LICENSE identifier isc
        lgpl-2.1        spdx LICENSE identifier lgpl 2 1( only| or later)?
        lgpl-3.0        spdx LICENSE identifier lgpl 3 0( only| or later)?
        mit-0           spdx LICENSE identifier mit 0
        mit             spdx LICENSE identifier mit
        mpl-2.0         spdx LICENSE identifier mpl 2 0
        unlicense       spdx LICENSE identifier unlicense
        zlib            spdx LICENSE identifier zlib
    """,
    Evidence.WORDING: """
        agpl            interacting with it remotely through a computer network
        apache-1.1      includes software developed by the apache software foundation
        apache-2.0      unless required by applicable law or agreed to in writing software distributed under the LICENSE
        apache-2.0      licensed to the apache software foundation (asf )?under one or more contributor
        apache-2.0      terms and conditions for use reproduction and distribution
        artistic        semblance of artistic control over the development of the package
        beerware        stuff is worth it you can buy me a beer in return
        bsd             redistribution and use in source and binary forms with or without modification are permitted
        bsd-3-clause    endorse or promote products derived from this software without specific prior written permission
        bsd-4-clause    advertising materials mentioning features or use of this software must display
        bsl-1.0         permission is hereby granted free of charge to any person or organization obtaining a copy
        cc0             waived all copyright and related or neighbou?ring rights
        cc0             dedicated all copyright and related and neighbou?ring rights
        epl             accompanying program is provided under the terms of this eclipse public LICENSE
        fsfap           copying and distribution of this file with or without modification are permitted in any medium
        gfdl            permission is granted to copy distribute and or modify this document
        gfdl            invariant sections (with )?no front cover texts and (with )?no back cover texts
        hpnd            permission to use copy modify (and )?distribute (and sell )?this software and its documentation
        isc             permission to use copy modify and (or )?distribute this software for any purpose with or without
        json            software shall be used for good not evil
        mit             permission is hereby granted free of charge to any person obtaining a copy of this software
        mpl-2.0         subject to the terms of the mozilla public LICENSE VERSION2 0
        ms-pl           governs use of the accompanying software if you use the software you accept this LICENSE
        ofl             permission is hereby granted free of charge to any person obtaining a copy of the font software
        openssl         includes software developed by the openssl project
        php             includes php software freely available from
        postgresql      without fee and without a written agreement is hereby granted
        proprietary     copying of this (file|software|document) via any medium is strictly prohibited
        reserved        reproduced stored in a retrieval system or transmitted in any form
        reserved        published broadcast rewritten or redistributed
        unlicense       unencumbered software released into the public domain
        zlib            altered source versions must be plainly marked as such
    """,
    Evidence.ADDRESS: """
        agpl-3.0        gnu org licenses agpl( 3 0)?
        apache-2.0      apache org licenses license 2 0
        apache-2.0      opensource org licenses? apache 2 0
        bsd-2-clause    opensource org licenses? bsd 2 clause
        bsd-3-clause    opensource org licenses? bsd 3 clause
        bsl-1.0         boost org license 1 0
        cc-by-nc-nd     creativecommons org licenses by nc nd
        cc-by-nc-sa     creativecommons org licenses by nc sa
        cc-by-nc        creativecommons org licenses by nc
        cc-by-nd        creativecommons org licenses by nd
        cc-by-sa        creativecommons org licenses by sa
        cc-by           creativecommons org licenses by
        cc0             creativecommons org publicdomain zero
        epl-1.0         eclipse org legal epl v10
        epl-2.0         eclipse org legal epl (2 0|v20)
        gfdl            gnu org (licenses|copyleft) fdl
        gpl-2.0         gnu org licenses (old licenses )?gpl 2 0
        gpl-3.0         gnu org licenses gpl 3 0
        gpl             gnu org (licenses|copyleft) gpl
        isc             opensource org licenses? isc
        lgpl-2.1        gnu org licenses (old licenses )?lgpl 2 1
        lgpl-3.0        gnu org licenses lgpl( 3 0)?
        lppl            latex project org lppl
        mit             opensource org licenses? mit
        mit             mit license org
        mpl-2.0         mozilla org (en us )?mpl 2 0
        odbl            opendatacommons org licenses odbl
        odc-by          opendatacommons org licenses by
        ofl             scripts sil org ofl
        ogl             nationalarchives gov uk doc open government licence
        pddl            opendatacommons org licenses pddl
        public-domain   creativecommons org publicdomain mark
        unlicense       unlicense org
        wtfpl           wtfpl net
    """,
    Evidence.VERSION: """
        afl-2.1         academic free LICENSE VERSION2 1
        afl-3.0         academic free LICENSE (afl )?VERSION3( 0)?
        agpl-3.0        affero general public LICENSE PUBLISHEDVERSION3( 0)?
        agpl-3.0        affero gpl VERSION3( 0)?
        agpl-3.0        agpl VERSION3( 0)?
        agpl-3.0        agplv3
        apache-1.1      apache (software )?LICENSE VERSION1 1
        apache-2.0      apache (software )?LICENSE VERSION2( 0)?
        apache-2.0      apache VERSION2( 0)? licen[cs]ed?
        apsl-2.0        apple public source LICENSE VERSION2( 0)?
        artistic-1.0    artistic LICENSE VERSION1( 0)?
        artistic-2.0    artistic LICENSE VERSION2( 0)?
        blueoak-1.0.0   blue oak model LICENSE VERSION1 0 0
        bsd-2-clause    bsd (2|two) clause
        bsd-2-clause    2 clause bsd
        bsd-2-clause    simplified bsd LICENSE
        bsd-2-clause    freebsd LICENSE
        bsd-3-clause    bsd (3|three) clause
        bsd-3-clause    3 clause bsd
        bsd-3-clause    new bsd LICENSE
        bsd-3-clause    modified bsd LICENSE
        bsd-3-clause    revised bsd LICENSE
        bsd-4-clause    bsd (4|four) clause
        bsd-4-clause    original bsd LICENSE
        0bsd            bsd zero clause
        0bsd            zero clause bsd
        bsl-1.0         boost software LICENSE( VERSION1 0)?
        busl-1.1        business source LICENSE( VERSION1 1)?
        cddl-1.0        cddl VERSION1 0
        cddl-1.1        cddl VERSION1 1
        cecill-2.1      cecill (LICENSE )?VERSION2 1
        cecill-b        cecill b
        cecill-c        cecill c
        ecl-2.0         educational community LICENSE VERSION2( 0)?
        elastic-2.0     elastic LICENSE VERSION2( 0)?
        epl-1.0         eclipse public LICENSE VERSION1( 0)?
        epl-2.0         eclipse public LICENSE VERSION2( 0)?
        epl-1.0         epl VERSION1 0
        epl-2.0         epl VERSION2 0
        eupl-1.1        eupl VERSION1 1
        eupl-1.2        eupl VERSION1 2
        eupl-1.2        european union public LICENSE (eupl )?VERSION1 2
        gfdl-1.2        free documentation LICENSE VERSION1 2
        gfdl-1.3        free documentation LICENSE VERSION1 3
        gpl-1.0         general public LICENSE PUBLISHED(version |v ?)1( 0)?
        gpl-2.0         general public LICENSE (gpl )?PUBLISHEDVERSION2( 0)?
        gpl-3.0         general public LICENSE (gpl )?PUBLISHEDVERSION3( 0)?
        gpl-2.0         version 2( 0)? of the gnu general public LICENSE
        gpl-3.0         version 3( 0)? of the gnu general public LICENSE
        gpl-2.0         gpl VERSION2( 0)?
        gpl-3.0         gpl VERSION3( 0)?
        gpl-2.0         gplv2
        gpl-3.0         gplv3
        lgpl-2.0        library general public LICENSE PUBLISHEDVERSION2( 0)?
        lgpl-2.1        lesser general public LICENSE (lgpl )?PUBLISHEDVERSION2( 1)?
        lgpl-3.0        lesser general public LICENSE (lgpl )?PUBLISHEDVERSION3( 0)?
        lgpl-2.1        lesser gpl VERSION2( 1)?
        lgpl-3.0        lesser gpl VERSION3( 0)?
        lgpl-2.1        lgpl VERSION2 1
        lgpl-3.0        lgpl VERSION3( 0)?
        lgpl-2.1        lgplv2( 1)?
        lgpl-3.0        lgplv3
        lppl-1.3        latex project public LICENSE (either )?VERSION1 3[a-c]?
        mit-0           mit no attribution
        mit-0           mit 0 LICENSE
        mpl-1.1         mozilla public LICENSE VERSION1 1
        mpl-2.0         mozilla public LICENSE VERSION2( 0)?
        mpl-1.1         mpl VERSION1 1
        mpl-2.0         mpl VERSION2 0
        mulanpsl-2.0    mulan (psl|permissive software LICENSE) VERSION2
        ofl-1.1         open font LICENSE VERSION1 1
        ogl-3.0         open government LICENSE VERSION3( 0)?
        osl-3.0         open software LICENSE (osl )?VERSION3( 0)?
        php-3.01        php LICENSE VERSION3 01
        psf-2.0         python software foundation LICENSE VERSION2
        upl-1.0         universal permissive LICENSE( upl)?( VERSION1 0)?
        zpl-2.1         zope public LICENSE (zpl )?VERSION2 1
    """,
    Evidence.NAME: """
        afl             academic free LICENSE
        agpl            affero (general public LICENSE|gpl)
        agpl            agpl
        apache          apache (software )?LICENSE
        artistic        perl artistic LICENSE
        beerware        beer ware LICENSE
        beerware        beerware
        cc-by-nc-nd     cc by nc nd
        cc-by-nc-sa     cc by nc sa
        cc-by-nc        cc by nc
        cc-by-nd        cc by nd
        cc-by-sa        cc by sa
        cc-by-nc-nd     creative commons (attribution|by) (NONCOMMERCIAL|nc) (NODERIVATIVES|nd)
        cc-by-nc-sa     creative commons (attribution|by) (NONCOMMERCIAL|nc) (SHAREALIKE|sa)
        cc-by-nc        creative commons (attribution|by) (NONCOMMERCIAL|nc)
        cc-by-nd        creative commons (attribution|by) (NODERIVATIVES|nd)
        cc-by-sa        creative commons (attribution|by) (SHAREALIKE|sa)
        cc-by           creative commons (attribution|by|namensnennung|atribución|reconocimiento|attribuzione)
        cc-by-nc-nd     attribution NONCOMMERCIAL NODERIVATIVES
        cc-by-nc-sa     attribution NONCOMMERCIAL SHAREALIKE
        cc-by-nc        attribution NONCOMMERCIAL [1-4] [05]
        cc-by-nd        attribution NODERIVATIVES
        cc-by-sa        attribution SHAREALIKE
        cc-by           attribution [1-4] [05] (international|unported|generic)
        cc-by-nc        creative commons namensnennung nicht ?kommerziell
        cc-by-nd        creative commons namensnennung keine ?bearbeitung(en)?
        cc-by-sa        creative commons namensnennung weitergabe unter gleichen bedingungen
        cc-by-nc        creative commons attribution pas d[ ’]utilisation commerciale
        cc-by-nd        creative commons attribution pas de modification
        cc-by-sa        creative commons attribution partage dans les mêmes conditions
        cc-by-nc        creative commons (atribución|reconocimiento) no ?comercial
        cc-by-nd        creative commons (atribución|reconocimiento) sin ?(obra ?)?derivadas?
        cc-by-sa        creative commons (atribución|reconocimiento) compartir ?igual
        cc-by-nc        creative commons attribuzione non commerciale
        cc-by-nd        creative commons attribuzione non opere derivate
        cc-by-sa        creative commons attribuzione condividi allo stesso modo
        cc0             cc0( 1 0)?( universal)?( public domain dedication)?
        cc0             cc zero
        cc0             creative commons (zero|cc0|public domain dedication)
        cddl            common development and distribution LICENSE
        cdla-permissive community data LICENSE agreement permissive
        cdla-sharing    community data LICENSE agreement sharing
        cecill          cecill
        cpl             common public LICENSE
        dl-de           datenlizenz deutschland
        epl             eclipse public LICENSE
        etalab          licence ouverte
        eupl            european union public LICENSE
        fal             free art LICENSE
        fal             licence art libre
        gfdl            free documentation LICENSE
        gfdl            gfdl
        iodl            italian open data LICENSE
        isc             isc LICENSE
        lgpl            lesser (general public LICENSE|gpl)
        lgpl            library general public LICENSE
        lgpl            lgpl
        lppl            latex project public LICENSE
        mit             mit (style )?licen[cs]ed?
        mit             license mit
        mit             licensed under (the )?mit
        mit             expat LICENSE
        ms-pl           microsoft public LICENSE
        ms-rl           microsoft reciprocal LICENSE
        mpl             mozilla public LICENSE
        ncsa            ncsa open source LICENSE
        odbl            open database LICENSE
        odbl            odbl
        odc-by          open data commons attribution LICENSE
        odc-by          odc by
        ofl             open font LICENSE
        ogl             open government LICENSE
        openrail        openrail( m)?
        openssl         openssl LICENSE
        opl             open publication LICENSE
        osl             open software LICENSE
        pddl            public domain dedication and LICENSE
        polyform        polyform (noncommercial|shield|small business|strict) LICENSE
        postgresql      postgresql LICENSE
        psf             python software foundation LICENSE
        public-domain   dedicated to the public domain
        public-domain   released (in)?to the public domain
        public-domain   placed in(to)? the public domain
        public-domain   public domain mark
        ruby            ruby LICENSE
        sspl            server side public LICENSE
        unicode         unicode (data files and software )?LICENSE
        unlicense       unlicense
        w3c             w3c (software|document|software and document) (notice and )?LICENSE
        wtfpl           wtfpl
        x11             x11 LICENSE
        zlib            zlib (libpng )?LICENSE
    """,
    Evidence.FAMILY: """
        bsd             bsd (style |like )?licen[cs]ed?
        cc              creative commons
        cc              some rights reserved
        gpl             general public licence
        gpl             gnu (gpl|public LICENSE)
        gpl             gpl licen[cs]ed?
        no-ai-training  text and data mining (rights )?(is |are )?(expressly )?(prohibited|reserved)
        no-ai-training  not be used (to train|for training) (any )?(ai|artificial intelligence|machine learning)
        non-commercial  non commercial (use|purposes) only
        non-commercial  noncommercial (use|purposes) only
        non-commercial  personal use only
        proprietary     proprietary and confidential
        proprietary     confidential and proprietary
        proprietary     end user LICENSE agreement
        public-domain   work is in the public domain
        public-domain   gemeinfrei
        reserved        alle rechte vorbehalten
        reserved        alle rechten voorbehouden
        reserved        tous droits r[eéÉ]serv[eéÉ]s
        reserved        todos (los derechos|os direitos) reservados
        reserved        tutti i diritti (sono )?riservati
        reserved        riproduzione riservata
        reserved        wszelkie prawa zastrzeżone
        reserved        reproduction (in whole or in part )?without (written )?permission is (strictly )?prohibited
    """,
    Evidence.HINT: """
        copyright       copyright (c |© ?)?YEAR
        copyright       © YEAR
        copyright       protected by copyright
        copyright       urheberrechtlich geschützt
        copyleft        copyleft
        other           spdx LICENSE identifier WORD
        other           licensed under (the terms of )?(the |a |an )?(WORD ){1,5}?LICENSE
        other           released under (the terms of )?(the |a |an )?(WORD ){1,5}?LICENSE
        other           distributed under (the terms of )?(the |a |an )?(WORD ){1,5}?LICENSE
    """,
}


def _parse_rule(evidence: Evidence, line: str) -> Rule:
    label, pattern = line.split(maxsplit=1)
    for placeholder, fragment in _PATTERN_FRAGMENTS.items():
        pattern = pattern.replace(placeholder, fragment)
    return Rule(None if label == "-" else label, evidence, pattern)


RULES = tuple(
    _parse_rule(evidence, line)
    for evidence, lines in _SIGNATURES.items()
    for line in lines.strip().splitlines()
)
