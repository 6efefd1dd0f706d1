"""Default templates for licence detection: licence names and excerpts from the published licence texts."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenceTemplate:
    """A licence `notice` and the `label` assigned to texts that match it.

    All `key_phrases` must match exactly. If none are given, the entire notice must match.
    """

    label: str
    notice: str
    key_phrases: tuple[str, ...] = ()


# Minimal phrases that identify the three licence families that most often restrict reuse.
BASE_PHRASES = (
    LicenceTemplate("cc-by", "cc by"),
    LicenceTemplate("gpl", "general public license"),
    LicenceTemplate("reserved", "all rights reserved"),
)

NOTICES = (
    LicenceTemplate("agpl", "GNU Affero General Public License"),
    LicenceTemplate("apache-2.0", "Apache License, Version 2.0"),
    LicenceTemplate("apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    LicenceTemplate(
        "apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License.",
        ("Apache License", "2.0"),
    ),
    LicenceTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    LicenceTemplate("bsd", "SPDX-License-Identifier: BSD"),
    LicenceTemplate("cc-by", "Creative Commons Attribution"),
    LicenceTemplate("cc-by-nc", "CC BY-NC"),
    LicenceTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenceTemplate("cc-by-nc-nd", "CC BY-NC-ND"),
    LicenceTemplate("cc-by-nc-sa", "CC BY-NC-SA"),
    LicenceTemplate("cc-by-nd", "CC BY-ND"),
    LicenceTemplate("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    LicenceTemplate("cc-by-sa", "CC BY-SA"),
    LicenceTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    LicenceTemplate("cc0", "CC0 1.0"),
    LicenceTemplate("gpl-2.0", "GNU General Public License, version 2"),
    LicenceTemplate("gpl-2.0", "SPDX-License-Identifier: GPL-2.0"),
    LicenceTemplate(
        "gpl-2.0",
        "under the terms of the GNU General Public License as published by the Free Software Foundation; either "
        "version 2 of the License",
        ("GNU General Public", "version 2"),
    ),
    LicenceTemplate("gpl-3.0", "GNU General Public License, version 3"),
    LicenceTemplate("gpl-3.0", "SPDX-License-Identifier: GPL-3.0"),
    LicenceTemplate(
        "gpl-3.0",
        "under the terms of the GNU General Public License as published by the Free Software Foundation, either "
        "version 3 of the License",
        ("GNU General Public", "version 3"),
    ),
    LicenceTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
        ("with or without fee", "hereby granted"),
    ),
    LicenceTemplate("lgpl", "GNU Lesser General Public License"),
    LicenceTemplate("mit", "MIT License"),
    LicenceTemplate("mit", "SPDX-License-Identifier: MIT"),
    LicenceTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files",
        ("hereby granted", "free of charge"),
    ),
    LicenceTemplate(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ("Mozilla Public", "2.0"),
    ),
    LicenceTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
        ("free and unencumbered", "public domain"),
    ),
)

TEMPLATES = BASE_PHRASES + NOTICES
