"""Text templates for detecting common licenses."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license text to match. Templates in a `family` are so similar that only the best match counts."""

    license: str
    family: str
    terms: str
    text: str


def _build_templates(
    license: str, family: str, terms: str, *texts: str
) -> list[LicenseTemplate]:
    spdx_tag = f"SPDX-License-Identifier: {license}"
    return [
        LicenseTemplate(license, family, terms, text) for text in (spdx_tag, *texts)
    ]


def _build_gnu_templates(
    short_name: str, name: str, version: str
) -> list[LicenseTemplate]:
    return _build_templates(
        f"{short_name}-{float(version)}",
        "GNU",
        "copyleft",
        f"GNU {name} Public License, version {version}",
        "free software: you can redistribute it and/or modify it under the terms of the GNU "
        f"{name} Public License as published by the Free Software Foundation, either version "
        f"{version} of the License",
    )


def _build_creative_commons_templates(
    short_name: str, name: str, terms: str
) -> list[LicenseTemplate]:
    return [
        template
        for version in ("3.0", "4.0")
        for template in _build_templates(
            f"CC-{short_name}-{version}",
            "Creative Commons",
            terms,
            f"CC {short_name} {version}",
            f"Creative Commons {name} {version}",
            f"creativecommons.org/licenses/{short_name}/{version}",
        )
    ]


_BSD_CLAUSES = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: Redistributions of source code must "
    "retain the above copyright notice, this list of conditions and the following disclaimer. "
    "Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)

# Standard license notices and grant clauses, labelled with their SPDX identifiers.
TEMPLATES = (
    *_build_templates(
        "MIT",
        "MIT",
        "permissive",
        "under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    *_build_templates(
        "Apache-2.0",
        "Apache",
        "permissive",
        "Apache License, Version 2.0",
        "www.apache.org/licenses/LICENSE-2.0",
    ),
    *_build_templates(
        "BSD-2-Clause", "BSD", "permissive", f"{_BSD_CLAUSES} THIS SOFTWARE IS PROVIDED"
    ),
    *_build_templates(
        "BSD-3-Clause",
        "BSD",
        "permissive",
        "may be used to endorse or promote products derived from this software without specific "
        "prior written permission",
    ),
    *_build_templates(
        "ISC",
        "ISC",
        "permissive",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    *_build_templates(
        "MPL-2.0",
        "Mozilla",
        "copyleft",
        "Mozilla Public License Version 2.0",
        "subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    *_build_gnu_templates("GPL", "General", "2"),
    *_build_gnu_templates("GPL", "General", "3"),
    *_build_gnu_templates("LGPL", "Lesser General", "2.1"),
    *_build_gnu_templates("LGPL", "Lesser General", "3"),
    *_build_gnu_templates("AGPL", "Affero General", "3"),
    *_build_creative_commons_templates("BY", "Attribution", "permissive"),
    *_build_creative_commons_templates("BY-SA", "Attribution-ShareAlike", "copyleft"),
    *_build_creative_commons_templates(
        "BY-ND", "Attribution-NoDerivatives", "no_derivatives"
    ),
    *_build_creative_commons_templates(
        "BY-NC", "Attribution-NonCommercial", "noncommercial"
    ),
    *_build_creative_commons_templates(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "noncommercial"
    ),
    *_build_creative_commons_templates(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "noncommercial"
    ),
    *_build_templates("CC0-1.0", "CC0", "public_domain", "CC0 1.0 Universal"),
    *_build_templates(
        "Unlicense",
        "Unlicense",
        "public_domain",
        "This is free and unencumbered software released into the public domain.",
    ),
    LicenseTemplate(
        "All-Rights-Reserved", "Reserved", "proprietary", "All rights reserved."
    ),
)
