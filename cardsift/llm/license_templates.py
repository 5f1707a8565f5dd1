"""Default templates for license detection."""

from __future__ import annotations

import re
from dataclasses import dataclass

from cardsift.llm.words import ALPHANUMERIC_WORD_PATTERN


def _words(text: str) -> list[str]:
    return re.findall(ALPHANUMERIC_WORD_PATTERN, text.encode().lower().decode())


@dataclass(frozen=True)
class LicenseTemplate:
    """A sentence or name that identifies a license.

    Attributes:
        key_phrases: The parts of ``text`` that a file must match word for word; other words may
            differ. If empty, the whole text is mandatory.
    """

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if not self.mandatory_places:
            raise ValueError(
                f"a template needs at least one mandatory word: {self.text!r}"
            )

    @property
    def words(self) -> list[str]:
        """The words of ``text``, tokenized and lowercased in the same way as scanned files."""
        return _words(self.text)

    @property
    def mandatory_places(self) -> list[int]:
        """The sorted positions in ``words`` that are covered by a key phrase."""
        words, positions = self.words, set()
        for phrase in map(_words, self.key_phrases or [self.text]):
            starts = [
                i for i in range(len(words)) if words[i : i + len(phrase)] == phrase
            ]
            if not starts:
                raise ValueError(f"{' '.join(phrase)!r} is no part of {self.text!r}")
            positions.update(range(starts[0], starts[0] + len(phrase)))
        return sorted(positions)


# Name-only templates for the three most common licenses.
LICENSE_NAMES = (
    LicenseTemplate("mit", "MIT License"),
    LicenseTemplate("apache", "Apache License"),
    LicenseTemplate("gpl", "General Public License"),
)

# Excerpts from the published texts and standard notices of common licenses, and their SPDX tags.
LICENSE_NOTICES = (
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
        ("hereby granted", "free of charge", "associated documentation"),
    ),
    LicenseTemplate(
        "apache",
        "Licensed under the Apache License, Version 2.0",
        ("under the Apache", "Version 2"),
    ),
    LicenseTemplate(
        "gpl",
        "you can redistribute it and/or modify it under the terms of the "
        "GNU General Public License",
        ("redistribute it", "GNU General Public"),
    ),
    LicenseTemplate(
        "lgpl", "GNU Lesser General Public License", ("Lesser General Public",)
    ),
    LicenseTemplate(
        "agpl", "GNU Affero General Public License", ("Affero General Public",)
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    LicenseTemplate(
        "isc",
        "distribute this software for any purpose with or without fee is hereby granted",
        ("for any purpose", "with or without fee"),
    ),
    LicenseTemplate("mpl", "Mozilla Public License"),
    LicenseTemplate("epl", "Eclipse Public License"),
    LicenseTemplate("boost", "Boost Software License"),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("free and unencumbered", "public domain"),
    ),
    LicenseTemplate("cc0", "CC0 1.0 Universal", ("CC0 1.0",)),
    LicenseTemplate("cc-by", "CC BY 4.0"),
    LicenseTemplate("cc-by", "Creative Commons Attribution 4.0"),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
    LicenseTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenseTemplate("all-rights-reserved", "All rights reserved"),
    LicenseTemplate("mit", "SPDX-License-Identifier: MIT"),
    LicenseTemplate("apache", "SPDX-License-Identifier: Apache"),
    LicenseTemplate("gpl", "SPDX-License-Identifier: GPL"),
    LicenseTemplate("bsd", "SPDX-License-Identifier: BSD"),
)
