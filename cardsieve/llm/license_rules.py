"""Sentence patterns and sentence-sequence rules for licence detection.

Sentence patterns are regular expressions matched at the start of a normalised sentence: lowercased, with
"licence" replaced by "license" and runs of non-alphanumeric characters collapsed to a single space. Their
wording comes from the published licence texts and their recommended notices.
"""

from dataclasses import dataclass

# Licence reuse categories, ordered from least to most restrictive.
LICENSE_CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "restricted",
    "reserved",
)


@dataclass(frozen=True)
class LicenseRule:
    """A sequence of consecutive sentence ids that identifies a licence. A "?" suffix marks an id as optional."""

    license: str
    terms: str
    sentences: str


_SUBJECT = r"(?:(?:this|the|all|these|our) (?:\w+ ){1,3}(?:is|are) |(?:\w+ )?(?:content|text|code) is )?"
_LICENSED_UNDER = (
    rf"(?:{_SUBJECT}(?:licensed|released|distributed|published|(?:made )?available|provided) under "
    r"(?:the terms of )?(?:the |an? )?|spdx license identifier |license )"
)
_REDISTRIBUTE = r"(?:\w+ ){1,3}is free software you can redistribute it and or modify it under the terms of (?:version \d of )?the "
_VERSION = (
    r"(?: as published by the free software foundation)?(?: either)? ?(?:version |v ?)?"
)

# GNU licence families as (abbreviation, full-name pattern, versions).
_GNU_LICENSES = (
    ("AGPL", "affero general", ("3.0",)),
    ("LGPL", "(?:lesser|library) general", ("2.1", "2.0", "3.0")),
    ("GPL", "general", ("2.0", "3.0")),
)

# Creative Commons variants (longest first) with their categories, then the full-name pattern of each element.
_CC_LICENSES = {
    "BY-NC-SA": "restricted",
    "BY-NC-ND": "restricted",
    "BY-NC": "restricted",
    "BY-ND": "restricted",
    "BY-SA": "copyleft",
    "BY": "permissive",
}
_CC_ELEMENTS = {
    "BY": "attribution",
    "NC": "non ?commercial",
    "SA": "share ?alike",
    "ND": r"no ?deriv\w+",
}
_CC_VERSIONS = ("4.0", "3.0")


def _version_pattern(version: str) -> str:
    major, minor = version.split(".")
    return _VERSION + (f"{major}(?: 0)?" if minor == "0" else f"{major} {minor}")


def _build_named_licenses() -> list[tuple[str, str, str]]:
    """Return (identifier, category, name pattern) for each licence that a single sentence can declare."""
    licenses = [
        ("MIT", "permissive", "mit"),
        (
            "Apache-2.0",
            "permissive",
            f"apache(?: software)?(?: license)?{_version_pattern('2.0')}",
        ),
        (
            "BSD-3-Clause",
            "permissive",
            "(?:bsd 3 clause|(?:3 clause|new|modified) bsd)",
        ),
        ("BSD-2-Clause", "permissive", "(?:bsd 2 clause|(?:2 clause|simplified) bsd)"),
        ("ISC", "permissive", "isc"),
        (
            "BSL-1.0",
            "permissive",
            f"(?:boost software license|bsl){_version_pattern('1.0')}",
        ),
        (
            "MPL-2.0",
            "copyleft",
            f"(?:mozilla public license|mpl){_version_pattern('2.0')}",
        ),
        (
            "EPL-2.0",
            "copyleft",
            f"(?:eclipse public license|epl){_version_pattern('2.0')}",
        ),
        ("CC0-1.0", "public_domain", "(?:creative commons )?(?:cc0|cc zero)"),
        ("Unlicense", "public_domain", "unlicense"),
    ]
    families = [
        (
            abbreviation,
            "copyleft",
            rf"(?:gnu )?(?:{full_name} public license|{abbreviation.lower()})",
            versions,
        )
        for abbreviation, full_name, versions in _GNU_LICENSES
    ]
    for variant, category in _CC_LICENSES.items():
        elements = "".join(
            f" (?:{part.lower()}|{_CC_ELEMENTS[part]})" for part in variant.split("-")
        )
        families.append(
            (
                f"CC-{variant}",
                category,
                f"(?:cc|creative commons){elements}(?: license)?",
                _CC_VERSIONS,
            )
        )
    for family, category, pattern, versions in families:
        licenses += [
            (f"{family}-{version}", category, pattern + _version_pattern(version))
            for version in versions
        ]
        licenses.append((family, category, pattern))
    return licenses


_NAMED_LICENSES = _build_named_licenses()

# Order matters: a sentence gets the id of the first pattern that matches at its start.
SENTENCE_PATTERNS = {
    "mit_grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit_notice": "the above copyright notice and this permission notice .*shall be included",
    "as_is": "(?:the|this) software is provided (?:by .* )?as is",
    "isc_grant": "permission to use copy modify and (?:or )?distribute this software for any purpose with or without",
    "bsd_grant": "redistribution and use in source and binary forms with or without modification are permitted",
    "bsd_source": "redistributions of source code must retain",
    "bsd_binary": "redistributions in binary form must reproduce",
    "bsd_advertising": "all advertising materials mentioning features or use of this software must display",
    "bsd_endorsement": "(?:neither )?the names? of .* to endorse or promote products",
    "apache_compliance": "you may not use this file except in compliance with the license",
    "mpl_notice": f"this source code form is subject to the terms of the mozilla public license{_version_pattern('2.0')}",
    "unlicense_release": "this is free and unencumbered software released into the public domain",
    "unlicense_grant": "anyone is free to copy modify publish use compile sell or distribute this software",
    "public_domain": rf"{_SUBJECT}(?:dedicated to|released into|placed in) the public domain",
    **{
        f"under_{name}": f"(?:{_LICENSED_UNDER}|{_REDISTRIBUTE}){pattern}"
        for name, _, pattern in _NAMED_LICENSES
    },
    "rights_reserved": r"(?:(?:copyright|c|\d{4}) .*)?all rights reserved",
    "copyright": r"copyright (?:c )?\d{4}",
}

# The first rule matching at a given sentence takes precedence, so longer rules must precede their prefixes.
RULES = (
    LicenseRule(
        "BSD-4-Clause", "permissive", "bsd_grant bsd_source bsd_binary bsd_advertising"
    ),
    LicenseRule(
        "BSD-3-Clause",
        "permissive",
        "bsd_grant bsd_source bsd_binary bsd_endorsement as_is?",
    ),
    LicenseRule("BSD-2-Clause", "permissive", "bsd_grant bsd_source bsd_binary as_is?"),
    LicenseRule("MIT", "permissive", "mit_grant mit_notice as_is?"),
    LicenseRule("MIT-0", "permissive", "mit_grant as_is"),
    LicenseRule("ISC", "permissive", "isc_grant as_is"),
    LicenseRule("Apache-2.0", "permissive", "under_Apache-2.0 apache_compliance"),
    LicenseRule("MPL-2.0", "copyleft", "mpl_notice"),
    LicenseRule("Unlicense", "public_domain", "unlicense_release unlicense_grant"),
    LicenseRule("Public-Domain", "public_domain", "public_domain"),
    *(
        LicenseRule(name, category, f"under_{name}")
        for name, category, _ in _NAMED_LICENSES
    ),
    LicenseRule("All-Rights-Reserved", "reserved", "rights_reserved"),
)

# Prefilter keywords: every rule requires at least one, so text containing none cannot match a licence.
LICENSE_KEYWORDS = (
    "licen",
    "under",
    "permission",
    "redistribution",
    "domain",
    "reserved",
    "copyright",
)
