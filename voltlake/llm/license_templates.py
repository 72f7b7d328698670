"""Text templates for detecting common licenses."""

import re
import string
from dataclasses import dataclass

# Matches a word in lowercased text: a run of digits, a-z and non-ASCII characters.
LICENSE_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def _tokenize(text: str) -> list[str]:
    return re.findall(LICENSE_WORD, text.translate(_ASCII_LOWER_TABLE))


@dataclass(frozen=True)
class LicenseTemplate:
    """A license notice template. Braces in ``text`` mark key phrases, all of which must match."""

    label: str
    text: str

    def __post_init__(self) -> None:
        if not self.key_phrases or not all(self.key_phrases):
            raise ValueError(
                f"a template of {self.label} needs key phrases with words in them"
            )

    @property
    def words(self) -> list[str]:
        return _tokenize(self.text)

    @property
    def key_phrases(self) -> list[range]:
        """The index range of each key phrase within ``words``."""
        return [
            range(
                len(_tokenize(self.text[: match.start()])),
                len(_tokenize(self.text[: match.end()])),
            )
            for match in re.finditer(r"\{[^{}]*\}", self.text)
        ]


# Short phrases that explicitly name a license.
NAMING_PHRASES = (
    LicenseTemplate("mit", "{under the MIT License}"),
    LicenseTemplate("apache-2", "{Apache License, Version 2}"),
    LicenseTemplate("cc-by-nc", "{CC BY-NC}"),
)

# Additional license names, plus the standard notices and opening sentences of public licenses.
NOTICES = (
    LicenseTemplate(
        "mit",
        "{Permission is hereby granted, free of charge}, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "{without restriction}",
    ),
    LicenseTemplate("mit", "{SPDX-License-Identifier: MIT}"),
    LicenseTemplate("apache-2", "{SPDX-License-Identifier: Apache-2.0}"),
    LicenseTemplate("apache-2", "www.{apache.org/licenses/LICENSE-2.0}"),
    LicenseTemplate(
        "bsd",
        "{Redistribution and use in source and binary forms}, with or without modification, "
        "{are permitted} provided that the following conditions are met",
    ),
    LicenseTemplate(
        "isc",
        "{Permission to use, copy, modify}, and/or distribute this software for any purpose "
        "{with or without fee} is hereby granted",
    ),
    *(
        LicenseTemplate(f"gpl-{version}", template_text.replace("#", version))
        for version in "23"
        for template_text in (
            "under the {GNU General Public License, version #}",
            "under the terms of the {GNU General Public License} as published by the Free Software "
            "Foundation, either {version #} of the License",
            "{SPDX-License-Identifier: GPL-#.0}",
        )
    ),
    LicenseTemplate("lgpl", "the {GNU Lesser General Public License}"),
    LicenseTemplate("agpl-3", "the {GNU Affero General Public License}"),
    LicenseTemplate("mpl-2", "the terms of the {Mozilla Public License}, v. {2.0}"),
    LicenseTemplate(
        "unlicense",
        "This is {free and unencumbered software} released into the {public domain}",
    ),
    LicenseTemplate("cc0", "{CC0 1.0}"),
    LicenseTemplate("cc-by", "{CC BY 4.0}"),
    LicenseTemplate("cc-by", "{Creative Commons Attribution 4.0} International"),
    LicenseTemplate("cc-by-sa", "{CC BY-SA}"),
    LicenseTemplate("cc-by-sa", "{Creative Commons Attribution-ShareAlike}"),
    LicenseTemplate("cc-by-nd", "{CC BY-ND}"),
    LicenseTemplate("cc-by-nc", "{Creative Commons Attribution-NonCommercial}"),
    LicenseTemplate("all-rights-reserved", "{All rights reserved}"),
)

TEMPLATES = NAMING_PHRASES + NOTICES
