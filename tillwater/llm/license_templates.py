"""Templates for the licence names and notices that the licence scan detects."""

import re
import string
from dataclasses import dataclass

# Words consist of ASCII letters, digits and any non-ASCII characters. Only A to Z are lowercased.
_SEPARATORS = "".join(chr(code) for code in range(128) if not chr(code).isalnum())
NORMALIZE_FROM = string.ascii_uppercase + _SEPARATORS
NORMALIZE_TO = string.ascii_lowercase + " " * len(_SEPARATORS)


def tokenize(text: str) -> list[str]:
    normalized = text.translate(str.maketrans(NORMALIZE_FROM, NORMALIZE_TO))
    return [word for word in normalized.split(" ") if word]


@dataclass(frozen=True)
class LicenseTemplate:
    """A licence text to match. Braces mark the key phrases that every match must contain."""

    label: str
    text: str

    def __post_init__(self):
        if not self.key_phrases or not all(words for _, words in self.key_phrases):
            raise ValueError(
                f"the template for {self.label} needs key phrases with words in them"
            )

    @property
    def words(self) -> list[str]:
        return tokenize(self.text)

    @property
    def key_phrases(self) -> list[tuple[int, list[str]]]:
        """The word offset and the words of each key phrase."""
        return [
            (len(tokenize(self.text[: phrase.start()])), tokenize(phrase[0]))
            for phrase in re.finditer(r"\{[^}]*\}", self.text)
        ]


# Unversioned names of the four most common licence families.
FAMILY_NAMES = (
    LicenseTemplate("gpl", "{GNU General Public License}"),
    LicenseTemplate("apache", "{Apache License}"),
    LicenseTemplate("cc-by", "{CC BY}"),
    LicenseTemplate("mit", "{MIT License}"),
)

# Names of specific licences, and the opening words of their standard notices.
NOTICES = (
    LicenseTemplate("gpl-2.0", "{GNU General Public License, version 2}"),
    LicenseTemplate("gpl-3.0", "{GNU General Public License, version 3}"),
    LicenseTemplate("lgpl", "{GNU Lesser General Public License}"),
    LicenseTemplate("agpl", "{GNU Affero General Public License}"),
    LicenseTemplate("apache-2.0", "{Apache License, Version 2.0}"),
    LicenseTemplate("cc-by-nc", "{CC BY-NC}"),
    LicenseTemplate("cc-by-nd", "{CC BY-ND}"),
    LicenseTemplate("cc-by-sa", "{CC BY-SA}"),
    LicenseTemplate("cc-by", "{Creative Commons Attribution}"),
    LicenseTemplate("cc0", "{CC0 1.0}"),
    LicenseTemplate("all-rights-reserved", "{All rights reserved}"),
    *(
        LicenseTemplate(label, f"{{SPDX-License-Identifier: {label}}}")
        for label in (
            "apache-2.0",
            "bsd",
            "gpl-2.0",
            "gpl-3.0",
            "isc",
            "mit",
            "mpl-2.0",
        )
    ),
    *(
        LicenseTemplate(
            f"gpl-{version}.0",
            "This program is free software: you can redistribute it and/or modify it under the "
            "terms of the {GNU General Public License} as published by the Free Software "
            f"Foundation, either {{version {version}}} of the License",
        )
        for version in (2, 3)
    ),
    LicenseTemplate(
        "mit",
        "{Permission is hereby granted, free of charge}, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "{without restriction}",
    ),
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
    LicenseTemplate(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the {Mozilla Public License}, v. {2.0}",
    ),
    LicenseTemplate(
        "unlicense",
        "This is {free and unencumbered} software released into the {public domain}",
    ),
)

TEMPLATES = FAMILY_NAMES + NOTICES
