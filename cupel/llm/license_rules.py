"""Normalisation steps, sentence patterns and matching rules for the license scanner."""

from typing import NamedTuple

# Prefilter: only sentences that contain one of these keywords are classified.
LEGAL_KEYWORD_PATTERN = (
    r"(?i)licen[sc]|copyright|©|rights\s+reserved|redistribut|permission|public\s+domain|warrant|liable|gpl"
    r"|creative\s+commons|\bcc[-\s]?(?:by|0)|misrepresent|advertising\s+materials"
)

# Regex replacements applied in order to a lowercased sentence, leaving words and numbers separated by single spaces.
NORMALISATION = (
    (r"licence", "license"),
    (r"(?<=\d)\+", " or later"),
    (r"(?:(?<=gpl)|\b)v(?:er|ersion)?\.?\s*(?=\d)|(?<=\d)\.0\b", " "),
    (r"©|\(c\)", " copyright "),
    (r"n['’]t\b", " not"),
    (r"[^\p{L}\p{N}]+", " "),
    (r"\b(?:the|a|an|gnu) ", ""),
    (r"affero (?:general public license|gpl)", "agpl"),
    (r"(?:lesser|library) (?:general public license|gpl)", "lgpl"),
    (r"general public license", "gpl"),
    (r"free documentation license", "gfdl"),
    (r"mozilla public license", "mpl"),
    (r"eclipse public license", "epl"),
    (r"as published by free software foundation (?:either )?", ""),
    (r"creative commons(?: cc)?", "cc"),
    (r"attribution", "by"),
    (r"non ?commercial", "nc"),
    (r"share ?alike", "sa"),
    (r"no ?deriv(?:ative works|\w*)", "nd"),
    (r"^ | $", ""),
)

PUBLIC_DOMAIN = "public_domain"
PERMISSIVE = "permissive"
WEAK_COPYLEFT = "weak_copyleft"
COPYLEFT = "copyleft"
UNKNOWN = "unknown"
RESTRICTED = "restricted"
PROPRIETARY = "proprietary"

# Ordered from least to most restrictive.
CATEGORIES = (
    PUBLIC_DOMAIN,
    PERMISSIVE,
    WEAK_COPYLEFT,
    COPYLEFT,
    UNKNOWN,
    RESTRICTED,
    PROPRIETARY,
)


class LicenseRule(NamedTuple):
    """Maps consecutive sentence ids to a license. A fallback rule applies only if no earlier rule matched."""

    license: str
    category: str
    sentences: str
    fallback: bool = False


_LICENSED_UNDER_PATTERN = r"(?:\b(?:under|subject to|governed by) (?:terms (?:and conditions )?of )?|^license |\blicense identifier )"
_OR_LATER_PATTERN = r"(?: of license)? or (?:at your option )?(?:any )?later"

# Supported GNU license versions, and Creative Commons terms and versions.
_GNU_FAMILIES = {
    "GPL": (COPYLEFT, "2.0 3.0"),
    "LGPL": (WEAK_COPYLEFT, "2.1 2.0 3.0"),
    "AGPL": (COPYLEFT, "3.0"),
}
_CC_TERMS = {
    "BY-NC-SA": RESTRICTED,
    "BY-NC-ND": RESTRICTED,
    "BY-NC": RESTRICTED,
    "BY-ND": RESTRICTED,
    "BY-SA": COPYLEFT,
    "BY": PERMISSIVE,
}
_CC_VERSIONS = ("-4.0", "-3.0", "")


def _identifier_to_phrase(identifier: str) -> str:
    return identifier.lower().removesuffix(".0").replace("-", " ").replace(".", " ")


# Licenses that a single sentence can grant by name, as (identifier, category, normalised name). Longer names go first.
_NAMED_LICENSES = (
    *(
        (
            f"{family}-{version}-{scope}",
            category,
            _identifier_to_phrase(f"{family}-{version}") + scope_pattern,
        )
        for family, (category, versions) in _GNU_FAMILIES.items()
        for version in versions.split()
        for scope, scope_pattern in (("or-later", _OR_LATER_PATTERN), ("only", ""))
    ),
    *(
        (family, category, family.lower())
        for family, (category, _) in _GNU_FAMILIES.items()
    ),
    *(
        (
            f"CC-{terms}{version}",
            category,
            _identifier_to_phrase(f"CC-{terms}{version}"),
        )
        for terms, category in _CC_TERMS.items()
        for version in _CC_VERSIONS
    ),
    ("CC0-1.0", PUBLIC_DOMAIN, "cc ?(?:0|zero)"),
    ("Unlicense", PUBLIC_DOMAIN, "unlicense"),
    ("Apache-2.0", PERMISSIVE, "apache (?:software )?(?:license )?2"),
    ("MIT", PERMISSIVE, "mit"),
    ("ISC", PERMISSIVE, "isc"),
    ("Zlib", PERMISSIVE, "zlib"),
    ("BSL-1.0", PERMISSIVE, "boost software license|bsl 1"),
    ("BSD-3-Clause", PERMISSIVE, "bsd 3 clause|(?:3 clause|new|revised|modified) bsd"),
    ("BSD-2-Clause", PERMISSIVE, "bsd 2 clause|(?:2 clause|simplified) bsd"),
    ("BSD", PERMISSIVE, "bsd"),
    ("MPL-2.0", WEAK_COPYLEFT, "mpl 2"),
    ("EPL-2.0", WEAK_COPYLEFT, "epl 2"),
    ("EPL-1.0", WEAK_COPYLEFT, "epl 1"),
    ("GFDL", COPYLEFT, "gfdl"),
)

# (sentence id, regex) pairs matched against the normalised sentence. The first match determines the id.
SENTENCE_PATTERNS = (
    (
        "DENIAL",
        r"\b(?:not|never|no longer) (?:be )?(?:licensed|released|distributed|published|available) under\b",
    ),
    *(
        (f"UNDER_{identifier}", rf"{_LICENSED_UNDER_PATTERN}(?:{name})\b")
        for identifier, _, name in _NAMED_LICENSES
    ),
    (
        "MIT_GRANT",
        "permission is hereby granted free of charge to any person obtaining copy",
    ),
    (
        "MIT_NOTICE",
        "above copyright notice and this permission notice .{0,40}shall be included",
    ),
    (
        "ISC_GRANT",
        "permission to use copy modify and (?:or )?distribute .{0,60}hereby granted provided that",
    ),
    (
        "0BSD_GRANT",
        "permission to use copy modify and (?:or )?distribute .{0,60}hereby granted$",
    ),
    ("BSD_GRANT", "redistribution and use in source and binary forms"),
    ("BSD_SOURCE", "redistributions of source code must retain"),
    ("BSD_BINARY", "redistributions in binary form must reproduce"),
    ("BSD_ADVERTISING", "all advertising materials mentioning features"),
    ("BSD_ENDORSEMENT", "be used to endorse or promote products"),
    (
        "ZLIB_GRANT",
        "permission is granted to anyone to use this software for any purpose",
    ),
    ("ZLIB_ORIGIN", "origin of this software must not be misrepresented"),
    ("UNLICENSE_GRANT", "free and unencumbered software released into public domain"),
    (
        "DEDICATION",
        r"\bthis \w+ is (?:hereby )?(?:dedicated to|released into|placed in|in) public domain",
    ),
    ("AS_IS", r"\bas is\b.{0,60}\bwarrant|\bwithout any warranty"),
    ("NO_LIABILITY", "in no event (?:shall|will)"),
    (
        "UNDER_OTHER",
        r"\blicensed under\b|\b(?:released|distributed) under .{0,80}\blicense\b|\blicense identifier\b",
    ),
    ("RIGHTS_RESERVED", "all rights reserved"),
    ("COPYRIGHT", r"^copyright\b|\bcopyright \d{4}"),
)

# Ordered by precedence: a rule consumes the sentences it matches, so a longer rule must precede any rule it contains.
RULES = (
    LicenseRule(
        "BSD-4-Clause",
        PERMISSIVE,
        "BSD_GRANT BSD_SOURCE BSD_BINARY BSD_ADVERTISING BSD_ENDORSEMENT",
    ),
    LicenseRule(
        "BSD-3-Clause", PERMISSIVE, "BSD_GRANT BSD_SOURCE BSD_BINARY BSD_ENDORSEMENT"
    ),
    LicenseRule("BSD-2-Clause", PERMISSIVE, "BSD_GRANT BSD_SOURCE BSD_BINARY"),
    LicenseRule("BSD-1-Clause", PERMISSIVE, "BSD_GRANT BSD_SOURCE AS_IS"),
    LicenseRule("MIT", PERMISSIVE, "MIT_GRANT MIT_NOTICE"),
    LicenseRule("MIT-0", PERMISSIVE, "MIT_GRANT AS_IS"),
    LicenseRule("ISC", PERMISSIVE, "ISC_GRANT AS_IS"),
    LicenseRule("0BSD", PERMISSIVE, "0BSD_GRANT AS_IS"),
    LicenseRule("Zlib", PERMISSIVE, "ZLIB_GRANT ZLIB_ORIGIN"),
    LicenseRule("Unlicense", PUBLIC_DOMAIN, "UNLICENSE_GRANT"),
    *(
        LicenseRule(identifier, category, f"UNDER_{identifier}")
        for identifier, category, _ in _NAMED_LICENSES
    ),
    LicenseRule("Public-Domain", PUBLIC_DOMAIN, "DEDICATION", fallback=True),
    *(
        LicenseRule("Unknown", UNKNOWN, grant)
        for grant in (
            "UNDER_OTHER",
            "BSD_GRANT",
            "MIT_GRANT",
            "ISC_GRANT",
            "0BSD_GRANT",
            "ZLIB_GRANT",
        )
    ),
    LicenseRule("All-Rights-Reserved", PROPRIETARY, "RIGHTS_RESERVED", fallback=True),
)
