"""Default templates for licence detection."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A text pattern that identifies the licence `label`.

    In `markup`, `[...]` is optional and may be nested, and `<name:N>` matches one to N words.
    All other words are required. Matching ignores case and punctuation.
    """

    name: str
    label: str
    markup: str


# The shortest phrases that name a licence.
MENTIONS = (
    Template("mit-mention", "mit", "under the MIT License"),
    Template("apache-2-mention", "apache-2", "Apache License, Version 2"),
    Template("cc-by-nc-mention", "cc-by-nc", "CC BY-NC"),
)

_GPL_VERSION_PREFIX = "[as published by the Free Software Foundation] [either] version"

# Notices that apply a licence to a work or reserve all rights.
NOTICES = (
    Template(
        "gpl-2-notice", "gpl-2", f"GNU General Public License {_GPL_VERSION_PREFIX} 2"
    ),
    Template(
        "gpl-3-notice", "gpl-3", f"GNU General Public License {_GPL_VERSION_PREFIX} 3"
    ),
    Template(
        "lgpl-2.1-notice",
        "lgpl-2.1",
        f"GNU Lesser General Public License {_GPL_VERSION_PREFIX} 2.1",
    ),
    Template(
        "lgpl-3-notice",
        "lgpl-3",
        f"GNU Lesser General Public License {_GPL_VERSION_PREFIX} 3",
    ),
    Template(
        "agpl-3-notice",
        "agpl-3",
        f"GNU Affero General Public License {_GPL_VERSION_PREFIX} 3",
    ),
    Template("mpl-2-notice", "mpl-2", "Mozilla Public License, [v.] [version] 2.0"),
    Template(
        "cc-by-notice",
        "cc-by",
        "Creative Commons Attribution <version:1>.0 [International]",
    ),
    Template("cc-by-sa-notice", "cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template(
        "cc-by-nc-notice", "cc-by-nc", "Creative Commons Attribution-NonCommercial"
    ),
    Template("cc0-notice", "cc0", "CC0 1.0 [Universal] [Public Domain Dedication]"),
    Template("mit-tag", "mit", "SPDX-License-Identifier: MIT"),
    Template("apache-2-tag", "apache-2", "SPDX-License-Identifier: Apache-2.0"),
    Template(
        "reserved",
        "all-rights-reserved",
        "[Copyright <holder:12>] All rights reserved.",
    ),
    Template(
        "unlicense-notice",
        "unlicense",
        "This is free and unencumbered <software:2> released into the public domain.",
    ),
)

# Grant clauses of licences that are usually quoted in full.
GRANTS = (
    Template(
        "mit-grant",
        "mit",
        """[[The] MIT License] [Copyright <holder:20>]
        Permission is hereby granted, free of charge, to any person obtaining a copy of this
        <software:3> and associated documentation files (the "<Software:2>"), to deal in the
        <Software:2> without restriction, including without limitation the rights to use, copy,
        modify, merge, publish, distribute, sublicense, and/or sell copies of the <Software:2>, and
        to permit persons to whom the <Software is:3> furnished to do so, subject to the following
        conditions: The above copyright notice and this permission notice [(including the next
        paragraph)] shall be included in all copies or substantial portions of the <Software:1>.""",
    ),
    Template(
        "isc-grant",
        "isc",
        """[ISC License] [Copyright <holder:20>]
        Permission to use, copy, modify, and[/or] distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
    ),
    Template(
        "bsd-grant",
        "bsd",
        """Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met:
        [<bullet:1>] Redistributions of source code must retain the [above] copyright notice, this
        list of conditions and the following disclaimer.
        [<bullet:1>] Redistributions in binary form must reproduce the [above] copyright notice,
        this list of conditions and the following disclaimer in the documentation and/or other
        materials provided with the distribution.""",
    ),
)

TEMPLATES = (*MENTIONS, *NOTICES, *GRANTS)
