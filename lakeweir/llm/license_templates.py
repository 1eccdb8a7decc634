"""Notice templates used for licence detection."""

# Common one-line notices for each licence family, plus distinctive sentences from its public licence text or header.
TEMPLATES = {
    "Apache": (
        "Licensed under the Apache License, Version 2.0",
        "Released under the Apache 2.0 License",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "MIT": (
        "Licensed under the MIT License",
        "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        "SPDX-License-Identifier: MIT",
    ),
    "BSD": (
        "Licensed under the BSD 3-Clause License",
        "Distributed under a BSD-style license",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "SPDX-License-Identifier: BSD-2-Clause",
    ),
    "ISC": (
        "Licensed under the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee",
        "SPDX-License-Identifier: ISC",
    ),
    "GPL": (
        "Licensed under the GNU General Public License",
        "Released under the GNU GPL",
        "You can redistribute it and/or modify it under the terms of the GNU General Public License",
        "SPDX-License-Identifier: GPL-3.0",
    ),
    "LGPL": (
        "Licensed under the GNU Lesser General Public License",
        "You can redistribute it and/or modify it under the terms of the GNU Lesser General Public License",
        "SPDX-License-Identifier: LGPL-2.1",
    ),
    "AGPL": (
        "Licensed under the GNU Affero General Public License",
        "You can redistribute it and/or modify it under the terms of the GNU Affero General Public License",
        "SPDX-License-Identifier: AGPL-3.0",
    ),
    "MPL": (
        "Licensed under the Mozilla Public License",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "SPDX-License-Identifier: MPL-2.0",
    ),
    "CC-BY": (
        "Licensed under CC BY 4.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-SA": (
        "Licensed under CC BY-SA 4.0",
        "Text is available under the Creative Commons Attribution-ShareAlike License",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC-BY-NC": (
        "Licensed under CC BY-NC 4.0",
        "Licensed under CC BY-NC-SA 4.0",
        "Licensed under CC BY-NC-ND 4.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    ),
    "CC-BY-ND": (
        "Licensed under CC BY-ND 4.0",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "public-domain": (
        "This work is marked with CC0 1.0 Universal",
        "This work is dedicated to the public domain",
        "This is free and unencumbered software released into the public domain",
    ),
    "all-rights-reserved": (
        "All rights reserved",
        "No part of this publication may be reproduced without prior written permission",
    ),
}

# Training examples for the unknown class: sentences that share words with the notices but declare none of these licences.
HARD_NEGATIVES = (
    "Licensed under the terms of the license in the file next to this one",
    "Released under the Example Commercial License, Version 2.0",
    "This work is licensed under a license that is available on request",
    "SPDX-License-Identifier: LicenseRef-Example-1.0",
    "You can redistribute it and/or modify it under the terms of your contract",
    "The general public may obtain a copy of the license at the town hall",
    "A driving license is granted to any person who passes the test",
    "Admission is free of charge, and all tables can be reserved",
    "All people have the same rights",
    "The team at MIT released version 2.0 of the software",
    "The site runs on Apache 2.4, on GNU or BSD systems",
    "Mozilla released version 4.0 of its browser to the public",
    "The talk compares the GPL, LGPL, AGPL, MPL and ISC",
    "Creative Commons is an international network",
    "The name of the domain is public",
    "No part of this work is done without permission",
)
