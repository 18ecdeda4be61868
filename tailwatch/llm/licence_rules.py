"""Sentence patterns for licence notices, and the rules that map sentence sequences to licences.

Patterns apply to normalised sentences: lower case, American spelling, single spaces in place of all
punctuation but the dot in a version number, and versions written as `version 2`, not `v2.0`.
"""

from typing import NamedTuple


class LicenceRule(NamedTuple):
    """A licence (SPDX id if available) and its ordered sentence ids. `?` marks optional ones."""

    licence: str
    category: str
    sentences: str


# Ordered from most to least restrictive.
CATEGORIES = (
    "non_commercial",
    "no_derivatives",
    "copyleft",
    "weak_copyleft",
    "permissive",
    "public_domain",
    # "All rights reserved" often precedes a grant, so it applies only if nothing else matches.
    "proprietary",
)

_LICENSING_KEYWORDS = (
    "licen",
    "copyright",
    "rights",
    "permission",
    "warrant",
    "redistribut",
    "domain",
    "gpl",
    "commons",
    "cc0",
    "cc-by",
    "cc by",
)
# Prefilter: every known sentence contains one of these, regardless of wrapping or punctuation.
# Other sentences are skipped before normalisation.
LEGAL_KEYWORDS = (
    *_LICENSING_KEYWORDS,
    "under",
    "later",
    "provided",
    "shall",
    "endorse",
    "gnu",
)
# An unrecognised sentence that matches this pattern may be a notice that needs manual review.
LEGAL_WORDING_PATTERN = r"\b(?:licen[sc]|copyright|warrant[yi]|redistribut|[al]?gpl(?:v\d)?\b|creative commons)"

_GRANT_PATTERN = (
    r"(?:(?<!not )(?<!never )(?<!no longer )"
    r"(?:licensed|released|distributed|available|published|provided) under (?:the terms of )?"
    r"(?:the |an? )?|spdx license identifier )"
)
_GNU_GRANT_PATTERN = r"redistribute it and or modify it under the terms of the "
_GNU_PUBLISHER_PATTERN = (
    r"(?:as published by the free software foundation )?(?:either )?"
)

# Licences that a single sentence can grant, mapped to (category, name pattern).
_NAMED_LICENCES = {
    "MIT": ("permissive", r"(?:mit|expat)(?: license)?"),
    "ISC": ("permissive", r"isc(?: license)?"),
    "Apache-2.0": ("permissive", r"apache (?:software )?(?:license )?(?:version )?2"),
    "BSD-3-Clause": ("permissive", r"(?:bsd 3 clause|(?:3 clause|new|modified) bsd)"),
    "BSD-2-Clause": ("permissive", r"(?:bsd 2 clause|(?:2 clause|simplified) bsd)"),
    "BSL-1.0": ("permissive", r"(?:boost software license|bsl) (?:version )?1"),
    "MPL-2.0": ("weak_copyleft", r"(?:mozilla public license|mpl) (?:version )?2"),
    "EPL-2.0": ("weak_copyleft", r"(?:eclipse public license|epl) (?:version )?2"),
    "CC0-1.0": ("public_domain", r"(?:creative commons )?(?:cc0|cc zero)"),
    "Unlicense": ("public_domain", r"unlicense"),
}

# GNU licence families, mapped to (category, full name pattern, versions).
_GNU_FAMILIES = {
    "AGPL": ("copyleft", "affero general public license", ("3.0",)),
    "LGPL": (
        "weak_copyleft",
        "(?:lesser|library) general public license",
        ("2.0", "2.1", "3.0"),
    ),
    "GPL": ("copyleft", "general public license", ("2.0", "3.0")),
}

# Creative Commons categories by licence elements, and patterns for the elements' full names.
_CC_CATEGORIES = {
    "BY-NC-SA": "non_commercial",
    "BY-NC-ND": "non_commercial",
    "BY-NC": "non_commercial",
    "BY-ND": "no_derivatives",
    "BY-SA": "copyleft",
    "BY": "permissive",
}
_CC_ELEMENT_PATTERNS = {
    "BY": "attribution",
    "NC": "non ?commercial",
    "SA": "share ?alike",
    "ND": "no ?deriv(?:ative)?s",
}


def _version_pattern(version: str) -> str:
    return "(?:version )?" + version.removesuffix(".0").replace(".", r"\.")


def _build_gnu_licences() -> dict[str, tuple[str, str]]:
    return {
        f"{family}-{version}": (
            category,
            f"(?:gnu )?(?:{name_pattern}|{family.lower()}) {_GNU_PUBLISHER_PATTERN}{_version_pattern(version)}",
        )
        for family, (category, name_pattern, versions) in _GNU_FAMILIES.items()
        for version in versions
    }


def _build_creative_commons_licences() -> dict[str, tuple[str, str]]:
    def elements_pattern(elements: str) -> str:
        return " ".join(
            f"(?:{part.lower()}|{_CC_ELEMENT_PATTERNS[part]})"
            for part in elements.split("-")
        )

    return {
        f"CC-{elements}-{version}": (
            category,
            f"(?:cc|creative commons) {elements_pattern(elements)} (?:license )?{_version_pattern(version)}",
        )
        for elements, category in _CC_CATEGORIES.items()
        for version in ("2.0", "2.5", "3.0", "4.0")
    }


_GNU_LICENCES = _build_gnu_licences()
_GRANTABLE_LICENCES = (
    _NAMED_LICENCES | _GNU_LICENCES | _build_creative_commons_licences()
)

# Patterns that identify sentences of the public licence texts, keyed by sentence id.
SENTENCE_PATTERNS = {
    f"grant_{licence}": f"(?:{_GRANT_PATTERN}|{_GNU_GRANT_PATTERN}){name_pattern}"
    for licence, (_, name_pattern) in _GRANTABLE_LICENCES.items()
} | {
    "or_later": r"or (?:at your option )?(?:any )?later",
    "all_rights_reserved": r"all rights reserved",
    "copyright": r"copyright (?:c )?\d{4}",
    "as_is": r"software is provided (?:by [a-z0-9 ]{1,80} )?as is",
    "no_liability": r"in no event shall",
    "mit_permission": r"permission is hereby granted free of charge to any person obtaining a copy",
    "mit_keep_notice": r"copyright notice and this permission notice shall be included in all",
    "isc_permission": r"permission to use copy modify and (?:or )?distribute this software for any "
    r"purpose with or without fee is hereby granted provided that",
    "bsd_permission": r"redistribution and use in source and binary forms with or without",
    "bsd_source": r"redistributions of source code must retain the above copyright",
    "bsd_binary": r"redistributions in binary form must reproduce the above copyright",
    "bsd_no_endorsement": r"be used to endorse or promote products derived from this software",
    "apache_copy": r"you may obtain a copy of the license at",
    "apache_as_is": r"distributed under the license is distributed on an as is basis",
    "apache_see": r"see the license for the specific language governing permissions",
    "gnu_no_warranty": r"in the hope that it will be useful but without any warranty",
    "gnu_see": r"see the gnu (?:\w+ )?general public license for more details",
    "gnu_copy": r"you should have received a copy of the gnu",
    "mpl_subject": r"subject to the terms of the mozilla public license version 2",
    "unlicense_release": r"free and unencumbered software released into the public domain",
    "public_domain": r"(?<!not )(?:is|placed|released|dedicated) (?:in|into|to) the public domain",
}

# Patterns that also occur in ordinary text, such as "needs Python 3 or later", count only if the
# sentence also matches its context pattern before normalisation.
CONTEXT_PATTERNS = {"or_later": "|".join((*_LICENSING_KEYWORDS, r"your\W+option"))}

# If two rules match from the same sentence, the one listed first takes precedence.
RULES = (
    LicenceRule(
        "BSD-3-Clause",
        "permissive",
        "bsd_permission bsd_source bsd_binary bsd_no_endorsement",
    ),
    LicenceRule("BSD-2-Clause", "permissive", "bsd_permission bsd_source bsd_binary"),
    LicenceRule(
        "MIT", "permissive", "mit_permission mit_keep_notice as_is? no_liability?"
    ),
    LicenceRule("MIT-0", "permissive", "mit_permission as_is no_liability?"),
    LicenceRule("ISC", "permissive", "isc_permission as_is?"),
    LicenceRule("MPL-2.0", "weak_copyleft", "mpl_subject"),
    LicenceRule("Unlicense", "public_domain", "unlicense_release"),
    *[
        LicenceRule(f"{licence}-or-later", category, f"grant_{licence} or_later")
        for licence, (category, _) in _GNU_LICENCES.items()
    ],
    *[
        LicenceRule(licence, category, f"grant_{licence}")
        for licence, (category, _) in _GRANTABLE_LICENCES.items()
    ],
    LicenceRule("Public-Domain", "public_domain", "public_domain"),
    LicenceRule("All-Rights-Reserved", "proprietary", "all_rights_reserved"),
)
