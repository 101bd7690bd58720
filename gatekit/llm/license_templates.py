"""Default templates for license detection."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """A license text to search for and the ``label`` assigned to its matches.

    ``similarity`` is the minimum similarity for a match, based on word-level edit distance.
    ``kind`` is copied to each match.
    """

    label: str
    text: str
    similarity: float = 0.8
    kind: str = "notice"


# Phrases that suggest a licensing statement wherever they appear.
KEY_PHRASES = tuple(
    LicenseTemplate(label, text, 1.0, "phrase")
    for label, text in (
        ("cc-by", "cc by"),
        ("gpl", "general public license"),
        ("reserved", "all rights reserved"),
    )
)

# License names must match exactly, since changing one word can identify a different license.
NAMES = tuple(
    LicenseTemplate(label, text, 1.0, "name")
    for label, text in (
        ("agpl", "Affero General Public License"),
        ("apache-2.0", "Apache License, Version 2.0"),
        ("apache-2.0", "Apache License 2.0"),
        ("apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
        ("bsd", "BSD 2-Clause"),
        ("bsd", "BSD 3-Clause"),
        ("cc-by", "Creative Commons Attribution"),
        ("cc-by-nc", "CC BY-NC"),
        ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
        ("cc-by-nd", "CC BY-ND"),
        ("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
        ("cc-by-sa", "CC BY-SA"),
        ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
        ("cc0", "CC0 1.0"),
        ("gfdl", "GNU Free Documentation License"),
        ("gpl", "SPDX-License-Identifier: GPL"),
        ("lgpl", "Lesser General Public License"),
        ("mit", "MIT License"),
        ("mit", "SPDX-License-Identifier: MIT"),
        ("mpl", "Mozilla Public License"),
    )
)

# Standard grants and headers of common licenses, which often appear with minor variations.
NOTICES = (
    LicenseTemplate(
        "apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at",
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    LicenseTemplate(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
    ),
    LicenseTemplate(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file, You can obtain one at",
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)

TEMPLATES = (*KEY_PHRASES, *NAMES, *NOTICES)
