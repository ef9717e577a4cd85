"""Names and notice templates for common licences, keyed by label."""

# Phrases reported as mentions wherever their words appear consecutively.
PHRASES = {
    "gpl": "GNU General Public License",
    "apache": "Apache License",
    "cc-by": "CC BY",
    "mit": "MIT License",
}

GNU_NOTICE = """This {work} is free software: you can redistribute it and/or modify it under the
terms of the GNU {variant} General Public License as published by the Free Software Foundation,
either version 3 of the License, or (at your option) any later version."""

# Each licence's common names, and the opening of its standard notice or text.
TEMPLATES = {
    "agpl": [
        "GNU Affero General Public License",
        "SPDX-License-Identifier: AGPL",
        GNU_NOTICE.format(work="program", variant="Affero"),
    ],
    "all-rights-reserved": ["All rights reserved"],
    "apache": [
        "Apache License, Version 2.0",
        "SPDX-License-Identifier: Apache",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at""",
    ],
    "bsd": [
        "BSD 2-Clause License",
        "BSD 3-Clause License",
        "SPDX-License-Identifier: BSD",
        """Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met""",
    ],
    "cc-by": ["CC BY 3.0", "CC BY 4.0", "Creative Commons Attribution"],
    "cc-by-nc": ["CC BY-NC", "Creative Commons Attribution-NonCommercial"],
    "cc-by-nc-nd": [
        "CC BY-NC-ND",
        "Creative Commons Attribution-NonCommercial-NoDerivatives",
    ],
    "cc-by-nc-sa": [
        "CC BY-NC-SA",
        "Creative Commons Attribution-NonCommercial-ShareAlike",
    ],
    "cc-by-nd": ["CC BY-ND", "Creative Commons Attribution-NoDerivatives"],
    "cc-by-sa": ["CC BY-SA", "Creative Commons Attribution-ShareAlike"],
    "cc0": ["CC0 1.0", "Creative Commons Zero"],
    "epl": ["Eclipse Public License"],
    "gfdl": ["GNU Free Documentation License"],
    "gpl": [
        "GNU General Public License",
        "SPDX-License-Identifier: GPL",
        GNU_NOTICE.format(work="program", variant=""),
    ],
    "isc": [
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies."""
    ],
    "lgpl": [
        "GNU Lesser General Public License",
        "SPDX-License-Identifier: LGPL",
        GNU_NOTICE.format(work="program", variant="Lesser"),
        GNU_NOTICE.format(work="library", variant="Lesser"),
    ],
    "mit": [
        "the MIT License",
        "SPDX-License-Identifier: MIT",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software""",
    ],
    "mpl": [
        "Mozilla Public License",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
        copy of the MPL was not distributed with this file, You can obtain one at""",
    ],
    "unlicense": [
        "This is free and unencumbered software released into the public domain."
    ],
}
