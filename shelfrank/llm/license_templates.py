"""Text templates used for license detection."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """License text to match and the label to assign. An ``exact`` template allows no edits."""

    label: str
    text: str
    exact: bool = False


# Phrases that identify a license family, regardless of variant or version.
FAMILY_PHRASES = (
    Template("cc-by", "CC BY", exact=True),
    Template("gpl", "General Public License", exact=True),
    Template("reserved", "All rights reserved", exact=True),
)

# Common names of specific licenses.
LICENSE_NAMES = (
    Template("agpl", "Affero General Public License", exact=True),
    Template("apache-2.0", "Apache License, Version 2.0", exact=True),
    Template("apache-2.0", "Apache License 2.0", exact=True),
    Template("bsd-2-clause", "BSD 2-Clause", exact=True),
    Template("bsd-3-clause", "BSD 3-Clause", exact=True),
    Template("bsd-4-clause", "BSD 4-Clause", exact=True),
    Template("cc-by-nc", "CC BY-NC", exact=True),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial", exact=True),
    Template("cc-by-nd", "CC BY-ND", exact=True),
    Template("cc-by-nd", "Creative Commons Attribution-NoDerivatives", exact=True),
    Template("cc-by-sa", "CC BY-SA", exact=True),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike", exact=True),
    Template("cc0", "CC0 1.0", exact=True),
    Template("gfdl", "GNU Free Documentation License", exact=True),
    Template("gpl-2.0", "GNU General Public License, version 2", exact=True),
    Template("gpl-3.0", "GNU General Public License, version 3", exact=True),
    Template("lgpl", "Lesser General Public License", exact=True),
    Template("mit", "MIT License", exact=True),
    Template("mpl", "Mozilla Public License", exact=True),
)

# The opening sentences of standard license notices, which often appear with minor edits.
NOTICES = (
    Template(
        "apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at",
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    Template(
        "gnu-notice",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    Template(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file, You can obtain one at",
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to "
        "copy, modify, publish, use, compile, sell, or distribute this software",
    ),
)

# The BSD licenses share their first two conditions and differ in the words that follow them.
BSD_VARIANTS = tuple(
    Template(label, f"provided with the distribution. {suffix}", exact=True)
    for label, suffix in (
        ("bsd-2-clause", "This software is provided"),
        ("bsd-3-clause", "Neither the"),
        ("bsd-3-clause", "3. Neither the"),
        ("bsd-3-clause", "The name of"),
        ("bsd-3-clause", "3. The name of"),
        ("bsd-4-clause", "All advertising materials"),
        ("bsd-4-clause", "3. All advertising materials"),
    )
)

STANDARD_TEMPLATES = FAMILY_PHRASES + LICENSE_NAMES + NOTICES + BSD_VARIANTS
