"""Templates for common license notices."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """A license notice template. ``license`` is the SPDX identifier, if one exists."""

    license: str
    text: str


# License names as they appear in one-line notices.
_NAMES = {
    "Apache-2.0": ("the Apache License, Version 2.0", "the Apache 2.0 License"),
    "MIT": ("the MIT License",),
    "BSD-2-Clause": ("the BSD 2-Clause License",),
    "BSD-3-Clause": ("the BSD 3-Clause License",),
    "ISC": ("the ISC License",),
    "MPL-2.0": ("the Mozilla Public License, Version 2.0",),
    "GPL-2.0": ("the GNU General Public License, version 2",),
    "GPL-3.0": ("the GNU General Public License, version 3",),
    "LGPL-2.1": ("the GNU Lesser General Public License, version 2.1",),
    "LGPL-3.0": ("the GNU Lesser General Public License, version 3",),
    "AGPL-3.0": ("the GNU Affero General Public License, version 3",),
    "CC0-1.0": ("CC0 1.0",),
    "CC-BY-4.0": (
        "CC BY 4.0",
        "a Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-SA-4.0": (
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC-BY-ND-4.0": (
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "CC-BY-NC-4.0": (
        "CC BY-NC 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC-BY-NC-SA-4.0": (
        "CC BY-NC-SA 4.0",
        "a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    ),
    "CC-BY-NC-ND-4.0": (
        "CC BY-NC-ND 4.0",
        "a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",
    ),
}

# The recommended GNU notice, and the name and version to substitute for each license.
_GNU_NOTICE = (
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {} "
    "Public License as published by the Free Software Foundation, either version {} of the "
    "License, or (at your option) any later version."
)
_GNU = {
    "GPL-2.0": ("General", "2"),
    "GPL-3.0": ("General", "3"),
    "LGPL-2.1": ("Lesser General", "2.1"),
    "LGPL-3.0": ("Lesser General", "3"),
    "AGPL-3.0": ("Affero General", "3"),
}

# Grant clauses or standard headers of other licenses, plus the all-rights-reserved notice.
_PASSAGES = {
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this '
        "file except in compliance with the License. You may obtain a copy of the License at"
    ),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, "
        "merge, publish, distribute, sublicense, and/or sell copies of the Software"
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met"
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with "
        "or without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies."
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
    ),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "all-rights-reserved": "All rights reserved.",
}

TEMPLATES = (
    *(
        Template(license_id, f"{verb} under {name}")
        for license_id, names in _NAMES.items()
        for name in names
        for verb in ("Licensed", "Released", "Distributed")
    ),
    *(
        Template(license_id, f"SPDX-License-Identifier: {license_id}")
        for license_id in _NAMES
    ),
    *(
        Template(license_id, _GNU_NOTICE.format(*parts))
        for license_id, parts in _GNU.items()
    ),
    *(Template(license_id, text) for license_id, text in _PASSAGES.items()),
)
