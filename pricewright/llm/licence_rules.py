"""Licence sentence patterns, and the rules that map sequences of them to a licence.

Patterns are Java regular expressions over normalised sentences: lowercased, with one spelling of
"license", numbers separated from letters, and punctuation, "the", "version" and "v" removed.
"""

# Prefilter: a text or sentence with none of these keywords cannot match any pattern below.
LICENCE_KEYWORDS = (
    "licen",
    "copyright",
    "©",
    "reserved",
    "permi",
    "redistribut",
    "warrant",
    "liable",
    "domain",
    "endorse",
    "under",
    "subject",
    "governed",
    "covered",
)

_GRANT = (
    "(?<!not )(?<!never )(?<!no longer )"
    "(?:(?:licensed|released|distributed|published|provided|available|shared)(?: to you)? under"
    "|modify it under|subject to|governed by|covered by)"
    "(?: a| an| terms of| terms and conditions of)*"
)
_PUBLISHER = "(?: as published by free software foundation)?(?: either)?"
_GPL = f"{_GRANT} (?:gnu )?(?:general public license(?: gpl)?|gpl)"
_LGPL = (
    f"{_GRANT} (?:gnu )?(?:(?:lesser|library) general public license(?: lgpl)?|lgpl)"
)
_AGPL = f"{_GRANT} (?:gnu )?(?:affero general public license(?: agpl)?|agpl)"

# GNU licences: SPDX family -> (grant pattern, versions).
_GNU = {
    "GPL": (_GPL, ("1.0", "2.0", "3.0")),
    "LGPL": (_LGPL, ("2.0", "2.1", "3.0")),
    "AGPL": (_AGPL, ("3.0",)),
}
# Creative Commons attribution licences: SPDX family -> pattern for its conditions.
_NC = " (?:nc|non ?commercial)"
_ND = " (?:nd|no ?deriv(?:s|atives))"
_SA = " (?:sa|share ?alike)"
_CC = {
    "CC-BY": "",
    "CC-BY-SA": _SA,
    "CC-BY-ND": _ND,
    "CC-BY-NC": _NC,
    "CC-BY-NC-SA": _NC + _SA,
    "CC-BY-NC-ND": _NC + _ND,
}
_CC_BY = "(?:creative commons )?(?:cc by|creative commons (?:attribution|by))"
_CC_CONDITION = f"(?:{_NC}|{_ND}|{_SA})"
_CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")


def _version_pattern(version: str) -> str:
    major, minor = version.split(".")
    return f"{major}(?: 0)?(?! [1-9]\\b)" if minor == "0" else f"{major} {minor}"


# Maps each sentence id to the pattern for its licence text or notice.
SENTENCE_PATTERNS = {
    "copyright": "copyright(?: c| copyright)* (?:19|20)[0-9]{2}",
    "all-rights-reserved": "all rights reserved",
    "as-is": "software is provided(?: by [a-z ]{1,80}?)? as is",
    "no-liability": "in no event shall [a-z ]{1,100}?be liable",
    "mit-notice": f"{_GRANT} (?:mit|expat)",
    "mit-permission": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit-include": "above copyright notice and this permission notice shall be included",
    "isc-notice": f"{_GRANT} isc",
    "isc-permission": "permission to use copy modify and(?: or)? distribute this software for any"
    " purpose with or without fee is hereby granted provided that",
    "bsd2-notice": f"{_GRANT} (?:bsd 2 clause|2 clause bsd|simplified bsd)",
    "bsd3-notice": f"{_GRANT} (?:bsd 3 clause|3 clause bsd|(?:new|modified|revised) bsd)",
    "bsd-permission": "redistribution and use in source and binary forms with or without"
    " modification are permitted",
    "bsd-source": "redistributions of source code must retain above copyright notice",
    "bsd-binary": "redistributions in binary form must reproduce above copyright notice",
    "bsd-endorse": "be used to endorse or promote products derived from this software",
    "apache1-notice": f"{_GRANT} apache(?: software)?(?: license)? 1 1",
    "apache2-notice": f"{_GRANT} apache(?: software)?(?: license)? {_version_pattern('2.0')}",
    "apache-copy": "you may obtain a copy of license at",
    "apache-as-is": "software distributed under license is distributed on an as is basis",
    "apache-see": "see license for specific language governing permissions",
    "mpl1-notice": f"{_GRANT} (?:mozilla public license|mpl) 1 1",
    "mpl2-notice": f"{_GRANT} (?:mozilla public license|mpl) {_version_pattern('2.0')}",
    "epl1-notice": f"{_GRANT} (?:eclipse public license|epl) {_version_pattern('1.0')}",
    "epl2-notice": f"{_GRANT} (?:eclipse public license|epl) {_version_pattern('2.0')}",
    "boost-notice": f"{_GRANT} (?:boost software license|bsl 1 0)",
    "cc0-notice": f"{_GRANT} (?:creative commons )?(?:cc 0|creative commons zero)",
    "unlicense-notice": f"{_GRANT} unlicense",
    "unlicense-text": "this is free and unencumbered software released",
    "public-domain": "(?<!not )(?:released into|dedicated to|placed in(?:to)?|work is in)"
    " public domain",
    **{f"{name.lower()}-notice": pattern for name, (pattern, _) in _GNU.items()},
    **{
        f"gnu-{version}": f"(?:general public license|[la]?gpl){_PUBLISHER} {_version_pattern(version)}"
        for version in ("1.0", "2.0", "2.1", "3.0")
    },
    "or-later": "(?<=[0-9] )(?:of license )?or (?:at your option )?(?:any )?(?:later|newer)",
    "gnu-hope": "is distributed in hope that it will be useful but without any warranty",
    "gnu-see": "see gnu [a-z ]{0,8}general public license for more details",
    "gnu-copy": "you should have received a copy of gnu [a-z ]{0,8}general public license",
    **{
        f"{name.lower()}-notice": f"{_GRANT} {_CC_BY}{conditions}(?!{_CC_CONDITION}\\b)"
        for name, conditions in _CC.items()
    },
    **{
        f"cc-{version}": f"{_CC_BY}{_CC_CONDITION}*(?: license)? {_version_pattern(version)}"
        for version in _CC_VERSIONS
    },
}

_GNU_TAIL = "gnu-hope? gnu-see? gnu-copy?"
_DISCLAIMER = "as-is? no-liability?"

# Ordered rules of (SPDX identifier, consecutive sentence ids), where "?" marks an optional id.
# A rule consumes the sentences it matches, so more specific rules must come first.
RULES = (
    ("BSD-3-Clause", f"bsd-permission bsd-source bsd-binary bsd-endorse {_DISCLAIMER}"),
    ("BSD-2-Clause", "bsd-permission bsd-source bsd-binary as-is no-liability?"),
    ("BSD-3-Clause", "bsd3-notice"),
    ("BSD-2-Clause", "bsd2-notice"),
    ("MIT", f"mit-permission mit-include {_DISCLAIMER}"),
    ("MIT", "mit-notice"),
    ("ISC", f"isc-permission {_DISCLAIMER}"),
    ("ISC", "isc-notice"),
    ("Apache-2.0", "apache2-notice apache-copy? apache-as-is? apache-see?"),
    ("Apache-1.1", "apache1-notice"),
    ("MPL-2.0", "mpl2-notice"),
    ("MPL-1.1", "mpl1-notice"),
    ("EPL-2.0", "epl2-notice"),
    ("EPL-1.0", "epl1-notice"),
    ("BSL-1.0", "boost-notice"),
    *(
        (
            f"{name}-{version}-{scope}",
            f"{name.lower()}-notice gnu-{version} {later} {_GNU_TAIL}",
        )
        for name, (_, versions) in _GNU.items()
        for version in versions
        for scope, later in (("or-later", "or-later"), ("only", ""))
    ),
    *((name, f"{name.lower()}-notice {_GNU_TAIL}") for name in _GNU),
    *(
        (f"{name}-{version}", f"{name.lower()}-notice cc-{version}")
        for name in _CC
        for version in _CC_VERSIONS
    ),
    *((name, f"{name.lower()}-notice") for name in _CC),
    ("CC0-1.0", "cc0-notice"),
    ("Unlicense", "unlicense-text public-domain"),
    ("Unlicense", "unlicense-notice"),
    ("LicenseRef-Public-Domain", "public-domain"),
    ("LicenseRef-All-Rights-Reserved", "copyright? all-rights-reserved"),
)
