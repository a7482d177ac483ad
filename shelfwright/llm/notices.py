"""Licence notice templates and hard negative examples for licence detection."""

# Common licence notices, grouped by licence family.
TEMPLATES = {
    "agpl": (
        "Licensed under the GNU Affero General Public License",
        "You can redistribute it and/or modify it under the terms of the GNU Affero General Public License"
        " as published by the Free Software Foundation",
        "SPDX-License-Identifier: AGPL-3.0",
    ),
    "apache": (
        "Licensed under the Apache License, Version 2.0",
        "You may not use this file except in compliance with the License. You may obtain a copy of the"
        " License at http://www.apache.org/licenses/LICENSE-2.0",
        "Released under the Apache 2.0 license",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted"
        " provided that the following conditions are met",
        "Licensed under the BSD 3-Clause License",
        "Released under the BSD 2-Clause License",
        "Use of this source code is governed by a BSD-style license",
        "SPDX-License-Identifier: BSD-3-Clause",
    ),
    "cc-by": (
        "This work is licensed under a Creative Commons Attribution 4.0 International License",
        "Licensed under CC BY 4.0",
        "SPDX-License-Identifier: CC-BY-4.0",
    ),
    "cc-by-nc": (
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
        "Licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 License",
        "Licensed under CC BY-NC 4.0",
        "Licensed under CC BY-NC-SA 4.0",
        "Licensed under CC BY-NC-ND 4.0",
    ),
    "cc-by-nd": (
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License",
        "Licensed under CC BY-ND 4.0",
    ),
    "cc-by-sa": (
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
        "Text is available under the Creative Commons Attribution-ShareAlike License",
        "Licensed under CC BY-SA 4.0",
    ),
    "gpl": (
        "Licensed under the GNU General Public License, version 3",
        "You can redistribute it and/or modify it under the terms of the GNU General Public License"
        " as published by the Free Software Foundation",
        "Released under the GNU GPL, version 2 or later",
        "SPDX-License-Identifier: GPL-3.0",
    ),
    "lgpl": (
        "Licensed under the GNU Lesser General Public License",
        "You can redistribute it and/or modify it under the terms of the GNU Lesser General Public License"
        " as published by the Free Software Foundation",
        "SPDX-License-Identifier: LGPL-2.1",
    ),
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
        " associated documentation files",
        "Released under the MIT License",
        "Licensed under the MIT License",
        "SPDX-License-Identifier: MIT",
    ),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "Licensed under the Mozilla Public License",
        "SPDX-License-Identifier: MPL-2.0",
    ),
    "proprietary": (
        "All rights reserved",
        "No part of this publication may be reproduced in any form without prior written permission",
        "Unauthorized copying of this file, via any medium, is strictly prohibited",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain",
        "Dedicated to the public domain under CC0 1.0 Universal",
        "SPDX-License-Identifier: CC0-1.0",
    ),
}

# Sentences that share vocabulary with the templates but do not declare a licence from a known family.
HARD_NEGATIVES = (
    "You must renew your driving license before the end of the month",
    "The restaurant is licensed to sell wine under the terms of its lease",
    "The new album was released under a different name",
    "The museum is open to the general public free of charge",
    "All seats are reserved, and members have equal rights",
    "She studied at MIT and now works on the Apache web server",
    "Version 2.0 of the software was published by the foundation",
    "This work is a creative study of the commons by an international team",
    "You may obtain a copy of the form at the office, or use this file",
    "Licensed under the terms of a separate agreement",
    "This work is released under a custom license, version 1.0",
    "SPDX-License-Identifier: NOASSERTION",
    "The domain name is public, but its source code is not",
    "Permission to leave is granted provided that the conditions are met",
)
