"""The wording of common licences and licence notices, for the licence scan.

Each licence consists of clauses in lower-case words, without punctuation. In
each clause one phrase is mandatory: it must stand in a document word for word.
"""

from __future__ import annotations

from typing import NamedTuple


class Clause(NamedTuple):
    wording: str
    key: str


class License(NamedTuple):
    """A label and the clauses that a document must all have to get it; ``base`` licences are counted place by place."""

    label: str
    clauses: tuple[Clause, ...]
    base: bool = False


LICENSES = (
    License("mit", (Clause("released under the mit license", "under the mit license"),), base=True),
    License("apache-2", (Clause("licensed under the apache license version 2 0", "apache license version 2"),), base=True),
    License("cc-by-nc", (Clause("licensed under cc by nc 4 0", "cc by nc"),), base=True),
    License("mit", (
        Clause(
            "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"
            " the software to deal in the software without restriction including without limitation the rights to use copy modify merge"
            " publish distribute sublicense and or sell copies of the software",
            "permission is hereby granted free of charge",
        ),
    )),
    License("apache-2", (
        Clause("you may not use this file except in compliance with the license", "use this file except in compliance with the license"),
        Clause("you may obtain a copy of the license at http www apache org licenses license 2 0", "www apache org licenses license 2 0"),
    )),
    License("bsd", (
        Clause(
            "redistribution and use in source and binary forms with or without modification are permitted provided that the following"
            " conditions are met",
            "redistribution and use in source and binary forms",
        ),
    )),
    License("bsd-3-clause", (
        Clause("redistributions of source code must retain the above copyright notice", "redistributions of source code must retain"),
        Clause("redistributions in binary form must reproduce the above copyright notice", "redistributions in binary form must reproduce"),
        Clause(
            "may be used to endorse or promote products derived from this software without specific prior written permission",
            "endorse or promote products derived from this software",
        ),
    )),
    License("isc", (
        Clause(
            "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
            "distribute this software for any purpose with or without fee is hereby granted",
        ),
    )),
    License("zlib", (
        Clause("the origin of this software must not be misrepresented", "origin of this software must not be misrepresented"),
        Clause("altered source versions must be plainly marked as such", "altered source versions must be plainly marked"),
    )),
    License("unlicense", (
        Clause("this is free and unencumbered software released into the public domain", "free and unencumbered software"),
    )),
    License("cc0", (Clause("dedicated to the public domain under cc0 1 0 universal", "cc0 1 0"),)),
    License("gpl-3", (
        Clause("this work is licensed under the gnu general public license version 3", "gnu general public license version 3"),
    )),
    License("gpl-2", (
        Clause("this work is licensed under the gnu general public license version 2", "gnu general public license version 2"),
    )),
    License("gpl", (
        Clause(
            "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software"
            " foundation",
            "under the terms of the gnu general public license as published",
        ),
    )),
    License("lgpl", (Clause("licensed under the gnu lesser general public license", "gnu lesser general public license"),)),
    License("agpl", (Clause("licensed under the gnu affero general public license", "gnu affero general public license"),)),
    License("mpl-2", (
        Clause("subject to the terms of the mozilla public license version 2 0", "mozilla public license version 2"),
    )),
    License("mpl-2", (
        Clause("this source code form is subject to the terms of the mozilla public license v 2 0", "terms of the mozilla public license v 2 0"),
    )),
    License("epl-2", (
        Clause("made available under the terms of the eclipse public license 2 0", "terms of the eclipse public license 2 0"),
    )),
    License("cc-by-sa", (Clause("licensed under cc by sa 4 0", "cc by sa"),)),
    License("cc-by-sa", (
        Clause(
            "licensed under a creative commons attribution sharealike 4 0 international license", "creative commons attribution sharealike"
        ),
    )),
    License("all-rights-reserved", (Clause("all rights reserved", "all rights reserved"),)),
)
