"""Notice templates used to detect common licenses."""

from typing import NamedTuple

# License categories, ordered from least to most restrictive.
TERMS = ("public_domain", "permissive", "copyleft", "restricted", "reserved")


class Template(NamedTuple):
    """One variant of a license notice. Matching ignores case and punctuation."""

    license: str
    terms: str
    text: str


# Maps each license's SPDX identifier and terms to the names used for it in notices.
_NAMES = {
    ("CC0-1.0", "public_domain"): ["CC0 1.0"],
    ("MIT", "permissive"): ["the MIT License"],
    ("ISC", "permissive"): ["the ISC License"],
    ("Apache-2.0", "permissive"): [
        "the Apache License, Version 2.0",
        "the Apache License 2.0",
    ],
    ("BSD-2-Clause", "permissive"): ["the BSD 2-Clause License"],
    ("BSD-3-Clause", "permissive"): ["the BSD 3-Clause License"],
    ("CC-BY-4.0", "permissive"): ["CC BY 4.0", "a Creative Commons Attribution 4.0"],
    ("MPL-2.0", "copyleft"): ["the Mozilla Public License 2.0"],
    ("GPL-2.0", "copyleft"): [
        "the GNU General Public License, version 2",
        "the GNU GPL v2",
    ],
    ("GPL-3.0", "copyleft"): [
        "the GNU General Public License, version 3",
        "the GNU GPL v3",
    ],
    ("LGPL", "copyleft"): ["the GNU Lesser General Public License"],
    ("AGPL", "copyleft"): ["the GNU Affero General Public License"],
    ("GFDL", "copyleft"): ["the GNU Free Documentation License"],
    ("CC-BY-SA-4.0", "copyleft"): [
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0",
    ],
    ("CC-BY-NC-4.0", "restricted"): [
        "CC BY-NC 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0",
    ],
    ("CC-BY-ND-4.0", "restricted"): ["CC BY-ND 4.0"],
    ("CC-BY-NC-SA-4.0", "restricted"): ["CC BY-NC-SA 4.0"],
    ("CC-BY-NC-ND-4.0", "restricted"): ["CC BY-NC-ND 4.0"],
}

_GPL_HEADER = """you can redistribute it and/or modify it under the terms of the GNU General Public
    License as published by the Free Software Foundation, either version {} of the License"""

# Excerpts from license texts and standard headers.
_PASSAGES = [
    Template("All-Rights-Reserved", "reserved", "All rights reserved"),
    Template(
        "Unlicense",
        "public_domain",
        "This is free and unencumbered software released into the public domain",
    ),
    Template(
        "MIT",
        "permissive",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction""",
    ),
    Template(
        "ISC",
        "permissive",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted""",
    ),
    Template(
        "BSD",
        "permissive",
        """Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met""",
    ),
    Template(
        "MPL-2.0",
        "copyleft",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    Template("GPL-2.0", "copyleft", _GPL_HEADER.format(2)),
    Template("GPL-3.0", "copyleft", _GPL_HEADER.format(3)),
]

TEMPLATES = (
    *(
        Template(*key, f"under {name}")
        for key, names in _NAMES.items()
        for name in names
    ),
    *_PASSAGES,
)
