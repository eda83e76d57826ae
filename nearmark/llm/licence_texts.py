"""Training data for the licence classifier: public licence names, licence notices and hard negatives."""

UNKNOWN = "unknown"

# Common names for each licence family. Version numbers are normalised, so one version matches all others.
FULL_NAMES = {
    "MIT": ("MIT License", "MIT Licence", "Expat License"),
    "Apache": ("Apache License, Version 2.0", "Apache License", "Apache 2.0 License"),
    "BSD": ("BSD 3-Clause License", "BSD License", "BSD-style license"),
    "GPL": (
        "GNU General Public License, version 3",
        "GNU General Public License",
        "GNU GPL",
        "GPL License",
        "GPLv3",
    ),
    "LGPL": (
        "GNU Lesser General Public License, version 3",
        "GNU Lesser General Public License",
        "GNU LGPL",
        "LGPL License",
        "LGPLv3",
    ),
    "AGPL": (
        "GNU Affero General Public License, version 3",
        "GNU Affero General Public License",
        "GNU AGPL",
        "AGPL License",
        "AGPLv3",
    ),
    "MPL": ("Mozilla Public License, v. 2.0", "Mozilla Public License", "MPL 2.0"),
    "CC-BY": (
        "CC BY 4.0",
        "Creative Commons Attribution 4.0",
        "Creative Commons Attribution License",
        "Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-SA": (
        "CC BY-SA",
        "CC BY-SA 4.0",
        "Creative Commons Attribution-ShareAlike",
        "Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC-BY-ND": (
        "CC BY-ND",
        "CC BY-ND 4.0",
        "Creative Commons Attribution-NoDerivatives",
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "CC-BY-NC": (
        "CC BY-NC",
        "CC BY-NC 4.0",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND 4.0",
        "Creative Commons Attribution-NonCommercial",
        "Creative Commons Attribution-NonCommercial 4.0 International License",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",
    ),
    "public-domain": (
        "CC0 1.0 Universal",
        "CC0 1.0",
        "CC0",
        "Public Domain Dedication",
    ),
}
# SPDX identifiers, which count as licence names when preceded by one of IDENTIFIER_PREFIXES.
IDENTIFIERS = {
    "MIT": ("MIT",),
    "Apache": ("Apache-2.0",),
    "BSD": ("BSD", "BSD-3-Clause"),
    "GPL": ("GPL", "GPL-3.0-only", "GPL-3.0-or-later"),
    "LGPL": ("LGPL", "LGPL-3.0-only", "LGPL-3.0-or-later"),
    "AGPL": ("AGPL", "AGPL-3.0-only", "AGPL-3.0-or-later"),
    "MPL": ("MPL-2.0",),
    "public-domain": ("Unlicense",),
}
IDENTIFIER_PREFIXES = ("SPDX-License-Identifier: ", "License: ")
NAMES = {
    family: (
        *names,
        *(
            prefix + identifier
            for identifier in IDENTIFIERS.get(family, ())
            for prefix in IDENTIFIER_PREFIXES
        ),
    )
    for family, names in FULL_NAMES.items()
}
# Keywords that distinguish licence families. A template only matches text that has all of the template's keywords.
LICENCE_NAME_WORDS = (
    "affero agpl apache bsd cc cc0 expat gpl lesser lgpl mit mozilla mpl nc nd noderivatives noncommercial sa "
    "sharealike unlicense"
)

# Sentence templates that grant a licence. The placeholder takes the licence name.
GRANT_TEMPLATES = (
    "{}",
    "Licensed under {}.",
    "Licensed under the {}.",
    "Released under the {}.",
    "This work is licensed under the {}.",
    "This software is distributed under the terms of the {}.",
    "Content is available under a {} unless otherwise noted.",
)

# Excerpts from the standard notices of each licence family.
NOTICES = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction",
    ),
    "Apache": (
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance "
        "with the License.",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ),
    "GPL": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
    ),
    "LGPL": (
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation",
    ),
    "AGPL": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
        "General Public License as published by the Free Software Foundation",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work is dedicated to the public domain.",
        "Released into the public domain.",
    ),
    "proprietary": (
        "All rights reserved.",
        "Proprietary and confidential.",
        "No part of this publication may be reproduced without prior written permission.",
        "Unauthorized copying of this file is strictly prohibited.",
    ),
}

# Synthetic sentences that use licence vocabulary but do not grant a known licence.
HARD_NEGATIVES = (
    "She lost her driving license last year.",
    "The restaurant is licensed to serve wine.",
    "Doctors must be licensed under the state law.",
    "The prisoner was released under the new rules.",
    "He studied physics at MIT.",
    "Sie kommt mit dem Zug.",
    "The Apache web server, version 2.0, was fast.",
    "The museum is open to the general public.",
    "A gnu is a large antelope.",
    "All seats are reserved for members.",
    "All people have equal rights.",
    "The creative team met in the House of Commons.",
    "The domain was registered by a public body.",
    "Version 4.0 of the software is free of charge.",
    "Send the report by mail and cc the editor.",
    "This work is available under the stairs.",
    "Mozilla makes a browser that runs on BSD.",
    "Permission was granted to build the house.",
    "The terms of the agreement are confidential.",
    "Licensed under the Example Corporation License, version 3.",
    "SPDX-License-Identifier: LicenseRef-Example",
    "License: number 4711, valid only in 2024 or later.",
    "Sie fährt mit 18 ohne License.",
    "Prices rose by 4.0 percent in 2020.",
)
