"""Signatures of software and content licences.

One rule per line: priority | label | signature. A signature is a regular
expression over words in lower case joined by single spaces, where everything
but letters and digits separates words ("2.0" reads "2 0"). Its first word is
plain and is the rule's keyword. Priority 3 names a licence and its version,
2 a licence, 1 a hint that some licence applies.
"""

from __future__ import annotations

SIGNATURES = r"""
3 | apache-1.0 | apache (software )?licen[sc]e( version| v)? 1 0
3 | apache-1.1 | apache (software )?licen[sc]e( version| v)? 1 1
3 | apache-2.0 | apache (software )?licen[sc]e( version| v)? 2( 0)?
3 | apache-2.0 | apache 2( 0)? licen[sc]e
2 | apache | apache (software )?licen[sc]e
3 | mit-0 | mit no attribution( licen[sc]e)?
2 | mit | mit licen[sc]e
2 | mit | mit x11 licen[sc]e
2 | mit | expat licen[sc]e
2 | x11 | x11 licen[sc]e
3 | gpl-1.0 | gnu general public licen[sc]e( as published by the free software foundation)?( either)?( version| v) ?1( 0)?
3 | gpl-2.0 | gnu general public licen[sc]e( as published by the free software foundation)?( either)?( version| v) ?2( 0)?
3 | gpl-3.0 | gnu general public licen[sc]e( as published by the free software foundation)?( either)?( version| v) ?3( 0)?
3 | gpl-2.0-or-later | gnu general public licen[sc]e( as published by the free software foundation)?( either)? version 2( of the licen[sc]e)? or( at your option)? any later version
3 | gpl-3.0-or-later | gnu general public licen[sc]e( as published by the free software foundation)?( either)? version 3( of the licen[sc]e)? or( at your option)? any later version
2 | gpl | gnu general public licen[sc]e
2 | gpl | general public licen[sc]e
3 | gpl-2.0 | gpl( version| v)? ?2( 0)?( only)? licen[sc]e
3 | gpl-2.0 | gpl2( 0)?( only)? licen[sc]e
3 | gpl-3.0 | gpl( version| v)? ?3( 0)?( only)? licen[sc]e
3 | gpl-3.0 | gpl3( 0)?( only)? licen[sc]e
2 | gpl | gpl licen[sc]e
2 | gpl | gnu gpl licen[sc]e
3 | lgpl-2.0 | gnu library general public licen[sc]e( version| v)? 2( 0)?
3 | lgpl-2.1 | gnu lesser general public licen[sc]e( as published by the free software foundation)?( either)?( version| v)? 2 1
3 | lgpl-3.0 | gnu lesser general public licen[sc]e( as published by the free software foundation)?( either)?( version| v)? 3( 0)?
2 | lgpl | gnu (lesser|library) general public licen[sc]e
2 | lgpl | lesser general public licen[sc]e
2 | lgpl | lgpl licen[sc]e
3 | agpl-1.0 | affero general public licen[sc]e( version| v)? 1( 0)?
3 | agpl-3.0 | gnu affero general public licen[sc]e( as published by the free software foundation)?( either)?( version| v)? 3( 0)?
2 | agpl | gnu affero general public licen[sc]e
2 | agpl | affero general public licen[sc]e
2 | agpl | agpl licen[sc]e
3 | gfdl-1.1 | gnu free documentation licen[sc]e( version| v)? 1 1
3 | gfdl-1.2 | gnu free documentation licen[sc]e( version| v)? 1 2
3 | gfdl-1.3 | gnu free documentation licen[sc]e( version| v)? 1 3
2 | gfdl | gnu free documentation licen[sc]e
3 | bsd-0-clause | zero clause bsd licen[sc]e
3 | bsd-1-clause | bsd 1 clause licen[sc]e
3 | bsd-2-clause | bsd 2 clause( simplified)? licen[sc]e
3 | bsd-2-clause | simplified bsd licen[sc]e
3 | bsd-2-clause | freebsd licen[sc]e
3 | bsd-3-clause | bsd 3 clause( new| revised)? licen[sc]e
3 | bsd-3-clause | revised bsd licen[sc]e
3 | bsd-3-clause | modified bsd licen[sc]e
3 | bsd-4-clause | bsd 4 clause( original)? licen[sc]e
2 | bsd | bsd( style)? licen[sc]e
3 | mpl-1.0 | mozilla public licen[sc]e( version| v)? 1 0
3 | mpl-1.1 | mozilla public licen[sc]e( version| v)? 1 1
3 | mpl-2.0 | mozilla public licen[sc]e( version| v)? 2( 0)?
2 | mpl | mozilla public licen[sc]e
3 | epl-1.0 | eclipse public licen[sc]e( version| v)? 1( 0)?
3 | epl-2.0 | eclipse public licen[sc]e( version| v)? 2( 0)?
2 | epl | eclipse public licen[sc]e
3 | edl-1.0 | eclipse distribution licen[sc]e( version| v)? 1( 0)?
3 | cddl-1.0 | common development and distribution licen[sc]e( cddl)?( version| v)? 1 0
3 | cddl-1.1 | common development and distribution licen[sc]e( cddl)?( version| v)? 1 1
2 | cddl | common development and distribution licen[sc]e
3 | cpl-1.0 | common public licen[sc]e( version| v)? 1 0
2 | cpl | common public licen[sc]e
3 | cpal-1.0 | common public attribution licen[sc]e( version| v)?( 1 0)?
3 | eupl-1.1 | european union public licen[sc]e( version| v)? 1 1
3 | eupl-1.2 | european union public licen[sc]e( version| v)? 1 2
2 | eupl | european union public licen[sc]e
3 | artistic-1.0 | artistic licen[sc]e( version| v)? 1 0
3 | artistic-2.0 | artistic licen[sc]e( version| v)? 2( 0)?
2 | artistic | artistic licen[sc]e
3 | bsl-1.0 | boost software licen[sc]e( version| v)?( 1 0)?
3 | busl-1.1 | business source licen[sc]e( version| v)?( 1 1)?
3 | afl-2.1 | academic free licen[sc]e( version| v)? 2 1
3 | afl-3.0 | academic free licen[sc]e( version| v)? 3( 0)?
2 | afl | academic free licen[sc]e
3 | osl-3.0 | open software licen[sc]e( version| v)? 3( 0)?
2 | osl | open software licen[sc]e
2 | isc | isc licen[sc]e
2 | zlib | zlib( libpng)? licen[sc]e
2 | libpng | libpng licen[sc]e
2 | unlicense | unlicense
2 | wtfpl | do what the fuck you want to public licen[sc]e
2 | wtfpl | wtfpl licen[sc]e
2 | beerware | beer ware licen[sc]e
2 | beerware | beerware licen[sc]e
2 | json | json licen[sc]e
2 | curl | curl licen[sc]e
2 | openssl | openssl licen[sc]e
2 | ssleay | ssleay licen[sc]e
3 | php-3.01 | php licen[sc]e( version| v)? 3 01
2 | php | php licen[sc]e
2 | ruby | ruby licen[sc]e
3 | psf-2.0 | python software foundation licen[sc]e( version| v)? 2
2 | psf | python software foundation licen[sc]e
2 | postgresql | postgresql licen[sc]e
2 | vim | vim licen[sc]e
2 | tcl | tcl( tk)? licen[sc]e
3 | zpl-2.1 | zope public licen[sc]e( version| v)? 2 1
2 | zpl | zope public licen[sc]e
2 | w3c | w3c software( notice and)?( document)? licen[sc]e
2 | ncsa | university of illinois( ncsa)? open source licen[sc]e
2 | ecl | educational community licen[sc]e
2 | upl | universal permissive licen[sc]e
3 | mulan-psl-2.0 | mulan permissive software licen[sc]e( version| v)? 2
2 | mulan-psl | mulan permissive software licen[sc]e
3 | ms-pl | microsoft public licen[sc]e
3 | ms-rl | microsoft reciprocal licen[sc]e
3 | ipl-1.0 | ibm public licen[sc]e( version| v)?( 1 0)?
3 | apsl-2.0 | apple public source licen[sc]e( version| v)? 2( 0)?
2 | apsl | apple public source licen[sc]e
3 | npl-1.1 | netscape public licen[sc]e( version| v)? 1 1
2 | npl | netscape public licen[sc]e
2 | qpl | q public licen[sc]e
2 | sspl | server side public licen[sc]e
2 | elastic | elastic licen[sc]e
2 | ofl | sil open font licen[sc]e
2 | ofl | open font licen[sc]e
2 | odbl | open (data commons open )?database licen[sc]e
2 | odc-by | open data commons attribution licen[sc]e
2 | lppl | latex project public licen[sc]e
2 | cecill | cecill( free software)? licen[sc]e
3 | cc0-1.0 | cc0( 1 0)?( universal)?( public domain)? licen[sc]e
3 | cc-by-nc-nd-4.0 | creative commons attribution non ?commercial no ?derivatives 4 0( international)?( public)? licen[sc]e
3 | cc-by-nc-sa-4.0 | creative commons attribution non ?commercial share ?alike 4 0( international)?( public)? licen[sc]e
3 | cc-by-nc-4.0 | creative commons attribution non ?commercial 4 0( international)?( public)? licen[sc]e
3 | cc-by-nd-4.0 | creative commons attribution no ?derivatives 4 0( international)?( public)? licen[sc]e
3 | cc-by-sa-4.0 | creative commons attribution share ?alike 4 0( international)?( public)? licen[sc]e
3 | cc-by-4.0 | creative commons attribution 4 0( international)?( public)? licen[sc]e
3 | cc-by-sa-3.0 | creative commons attribution share ?alike 3 0( unported)? licen[sc]e
3 | cc-by-3.0 | creative commons attribution 3 0( unported)? licen[sc]e
2 | cc-by-nc | creative commons attribution non ?commercial licen[sc]e
2 | cc-by-sa | creative commons attribution share ?alike licen[sc]e
2 | cc-by | creative commons attribution licen[sc]e
2 | cc | creative commons( public)? licen[sc]e
2 | mit | permission is hereby granted free of charge to any person obtaining a copy
2 | isc | permission to use copy modify and or distribute this software for any purpose
2 | bsd | redistribution and use in source and binary forms with or without modification
2 | public-domain | released into the public domain
2 | public-domain | dedicated to the public domain
2 | proprietary | all rights reserved
2 | proprietary | proprietary( software)? licen[sc]e
1 | unknown-license | licensed under( the)?( terms of)?
1 | unknown-license | released under( the)?( terms of)?( [^ ]+){0,4} licen[sc]e
1 | unknown-license | distributed under( the)?( terms of)?( [^ ]+){0,4} licen[sc]e
"""


def rules() -> list[tuple[int, int, str, str, str]]:
    """(rule number, priority, label, keyword, signature) of every rule.

    To the signatures above come, for each label, its machine-readable tag
    and the two headings under which licence files name it.
    """
    found = []
    for line in SIGNATURES.strip().splitlines():
        priority, label, signature = (part.strip() for part in line.split(" | "))
        found.append((int(priority), label, signature.split(" ")[0].split("(")[0], signature))
    for label in dict.fromkeys(r[1] for r in found if r[0] > 1):
        name = label.replace("-", " ").replace(".", " ")
        found.append((3, label, "spdx", f"spdx license identifier {name}"))
        # A single word may well begin the next sentence: "lost her license. Ruby went home".
        heading = "( id| name)?" if " " in name else " (id|name)"
        found.append((3, label, "license", f"license{heading} {name}"))
        found.append((3, label, "licence", f"licence{heading} {name}"))
    return [(i, *r) for i, r in enumerate(found)]
