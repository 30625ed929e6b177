"""Sample license notices, keyed by expected license label. Notices are pipe-delimited."""

NEGATED_NOTICES = """
    This is not licensed under the MIT License. | No longer distributed under the GNU GPL.
    | The photograph is not yet in the public domain. | It is incompatible with the Apache License."""

NOTICES_BY_LICENSE = {
    "0bsd": "SPDX: 0BSD | Zero-Clause BSD | BSD Zero Clause",
    "afl-3.0": "Academic Free License version 3.0 | AFL-3.0",
    "agpl": "GNU Affero General Public License | This server is AGPL.",
    "agpl-3.0": """
        GNU Affero General Public License v3.0 or later | AGPL-3.0 | AGPLv3
        | specifically designed to ensure cooperation with the community in the case of network server software""",
    "apache": "Apache-licensed",
    "apache-1.1": "The Apache Software License, Version 1.1",
    "apache-2.0": """
        Apache License, Version 2.0 | Apache 2.0 licensed | SPDX-License-Identifier: Apache-2.0
        | http://www.apache.org/licenses/LICENSE-2.0 | TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION
        | You may not use this file except in compliance with the License.
        | Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements.""",
    "apsl-2.0": "Apple Public Source License | APSL-2.0",
    "artistic": "The Perl Artistic License | You can modify it under the same terms as Perl itself.",
    "artistic-1.0": "such that the Copyright Holder maintains some semblance of artistic control",
    "artistic-2.0": "The Artistic License 2.0",
    "beerware": 'Beerware | "THE BEER-WARE LICENSE" | You can buy me a beer in return.',
    "blueoak-1.0.0": "Blue Oak Model License | BlueOak-1.0.0",
    "bsd": """
        governed by a BSD-style license | License: BSD
        | Redistribution and use in source and binary forms, with or without modification, are permitted
        | 1. Redistributions of source code must retain the above copyright notice,
        | 2. Redistributions in binary form must reproduce the above copyright notice,""",
    "bsd-2-clause": "BSD-2-Clause | two-clause BSD | Simplified BSD | FreeBSD License",
    "bsd-3-clause": """
        BSD-3-Clause | The 3-Clause BSD License | New BSD License
        | may be used to endorse or promote products derived from this software""",
    "bsd-4-clause": """
        BSD-4-Clause | four-clause BSD | the original BSD license
        | All advertising materials mentioning features or use of this software must display""",
    "bsl-1.0": """
        Boost Software License, Version 1.0 | BSL-1.0 | https://www.boost.org/LICENSE_1_0.txt
        | solely in the form of machine-executable object code generated by a source language processor""",
    "busl-1.1": "Business Source License 1.1 | BUSL-1.1",
    "cc-by": "CC BY 4.0 | Creative Commons Attribution 4.0 | https://creativecommons.org/licenses/by/4.0/",
    "cc-by-nc": """
        CC BY-NC 3.0 | Creative Commons Attribution-NonCommercial | https://creativecommons.org/licenses/by-nc/4.0/
        | Namensnennung-Nicht kommerziell 4.0 | Attribution - Pas d'Utilisation Commerciale | Atribución-NoComercial""",
    "cc-by-nc-nd": """
        CC BY-NC-ND 4.0 | Attribution-NonCommercial-NoDerivatives 4.0 International
        | https://creativecommons.org/licenses/by-nc-nd/4.0/""",
    "cc-by-nc-sa": """
        CC BY-NC-SA 2.5 | Creative Commons Attribution-Noncommercial-Share Alike
        | https://creativecommons.org/licenses/by-nc-sa/3.0/""",
    "cc-by-nd": """
        CC BY-ND | Attribution-NoDerivs 3.0 Unported | https://creativecommons.org/licenses/by-nd/4.0/
        | Namensnennung - Keine Bearbeitungen 4.0""",
    "cc-by-sa": """
        CC BY-SA 3.0 | Creative Commons Attribution-ShareAlike | https://creativecommons.org/licenses/by-sa/4.0/
        | Namensnennung - Weitergabe unter gleichen Bedingungen | Attribution - Partage dans les Mêmes Conditions
        | Reconocimiento-CompartirIgual 4.0""",
    "cc0-1.0": """
        CC0 1.0 Universal | Creative Commons Zero | https://creativecommons.org/publicdomain/zero/1.0/
        | The author has waived all copyright and related or neighboring rights to this work.""",
    "cddl": "Common Development and Distribution License | CDDL-1.1",
    "cdla-permissive": "CDLA-Permissive-2.0 | Community Data License Agreement - Permissive",
    "cdla-sharing": "CDLA-Sharing-1.0 | Community Data License Agreement - Sharing",
    "cecill": "governed by the CeCILL-B license | régi par la licence CeCILL",
    "copyright": "Copyright © 2020 | This page is protected by copyright. | It contains copyrighted material.",
    "creative-commons": "under a Creative Commons license | sous licence Creative Commons",
    "dl-de": "Datenlizenz Deutschland | dl-de/by-2-0",
    "ecl-2.0": "Educational Community License, Version 2.0 | ECL-2.0",
    "elastic-2.0": "Elastic License 2.0 | ELv2",
    "epl": "Eclipse Public License",
    "epl-1.0": "Eclipse Public License v1.0 | legal/epl-v10.html",
    "epl-2.0": "Eclipse Public License - v 2.0 | EPL-2.0",
    "etalab-2.0": "Licence Ouverte | etalab-2.0",
    "eupl": "European Union Public Licence | EUPL v1.2",
    "gfdl": """
        GNU Free Documentation License | GFDL | https://www.gnu.org/licenses/fdl.html
        | with no Invariant Sections, no Front-Cover Texts, and no Back-Cover Texts""",
    "gpl": "GNU General Public Licence | released under the GPL | Licence publique générale GNU",
    "gpl-1.0": "GNU General Public License, version 1 | GPL-1.0",
    "gpl-2.0": """
        GNU General Public License version 2 | GPL-2.0-only | GPLv2
        | The licenses for most software are designed to take away your freedom to share and change it.""",
    "gpl-2.0-or-later": """
        GPL-2.0-or-later | GPLv2 or later | GNU General Public License as published by the Free Software Foundation;
        either version 2 of the License, or (at your option) any later version.""",
    "gpl-3.0": """
        GNU General Public License v3.0 | GPL version 3 | GPLv3
        | is a free, copyleft license for software and other kinds of works. The licenses for most software""",
    "gpl-3.0-or-later": "GNU General Public License v3.0 or later | GPL-3.0-or-later | GPLv3 or newer",
    "isc": """
        ISC License | "license": "ISC"
        | Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee""",
    "json": "The Software shall be used for Good, not Evil.",
    "lgpl": "GNU Lesser General Public License | GNU LGPL",
    "lgpl-2.0": "GNU Library General Public License, version 2 | LGPL-2.0",
    "lgpl-2.1": "GNU Lesser General Public License, version 2.1 | LGPL-2.1 | LGPLv2.1",
    "lgpl-3.0": "GNU Lesser General Public License v3.0 | LGPL-3.0 | LGPLv3",
    "lppl": "LaTeX Project Public License | LPPL-1.3c",
    "mit": """
        The MIT License | SPDX-License-Identifier: MIT | Released under MIT. | https://opensource.org/licenses/MIT
        | Expat License | unter der MIT-Lizenz veröffentlicht | bajo la licencia MIT
        | Permission is hereby granted, free of charge, to any person obtaining a copy of this software
        | This notice shall be included in all copies or substantial portions of the Software.""",
    "mit-0": "MIT No Attribution | SPDX-License-Identifier: MIT-0",
    "mpl": "Mozilla Public License",
    "mpl-1.1": "Mozilla Public License Version 1.1 | MPL 1.1",
    "mpl-2.0": "Mozilla Public License, v. 2.0 | MPL-2.0 | If a copy of the MPL was not distributed with this file,",
    "ms-pl": "Microsoft Public License | SPDX-License-Identifier: MS-PL",
    "ms-rl": "Microsoft Reciprocal License | SPDX-License-Identifier: MS-RL",
    "mulanpsl-2.0": "Mulan PSL v2 | MulanPSL-2.0",
    "ncsa": "University of Illinois/NCSA Open Source License",
    "no-training": "This book may not be used to train artificial intelligence. | Text and data mining is prohibited.",
    "non-commercial": "For personal, non-commercial use only. | For research purposes only. | Not for commercial use.",
    "odbl-1.0": "Open Database License | ODbL",
    "odc-by-1.0": "Open Data Commons Attribution License | ODC-By",
    "ofl-1.1": "SIL Open Font License | OFL-1.1 | to any person obtaining a copy of the Font Software",
    "ogl": "Open Government Licence v3.0 | OGL-UK-3.0",
    "openrail": "OpenRAIL-M | Responsible AI License",
    "openssl": "OpenSSL License | This product includes software developed by the OpenSSL Project.",
    "osl-3.0": "Open Software License v. 3.0 | OSL-3.0",
    "pddl-1.0": "Public Domain Dedication and License | PDDL-1.0",
    "php-3.01": "subject to version 3.01 of the PHP license",
    "polyform": "PolyForm Noncommercial License 1.0.0",
    "postgresql": """
        The PostgreSQL Licence | for any purpose, without fee, and without a written agreement is hereby granted""",
    "proprietary": """
        Unauthorized copying of this file is prohibited. | No part of this publication may be reproduced.
        | This material may not be published, broadcast, rewritten or redistributed. | Proprietary and confidential
        | CONFIDENTIAL AND PROPRIETARY | End-User License Agreement | Not for redistribution.""",
    "psf-2.0": "PSF-2.0",
    "public-domain": "This code is in the public domain. | Public Domain Mark 1.0 | Dieses Werk ist gemeinfrei.",
    "reserved": """
        Alle Rechte vorbehalten. | Tous droits réservés. | Todos los derechos reservados.
        | Todos os direitos reservados. | Tutti i diritti riservati. | Alle rechten voorbehouden.""",
    "ruby": "the Ruby License",
    "sspl-1.0": "Server Side Public License | SSPL",
    "unicode": "UNICODE, INC. LICENSE AGREEMENT | Unicode-DFS-2016",
    "unlicense": """
        The Unlicense | https://unlicense.org/
        | This is free and unencumbered software released into the public domain.""",
    "upl-1.0": "Universal Permissive License | UPL-1.0",
    "w3c": "W3C Software and Document Notice and License",
    "wtfpl": "WTFPL",
    "x11": "X11 License",
    "zlib": """
        zlib/libpng License | SPDX-License-Identifier: Zlib | The origin of this software must not be misrepresented;
        | Altered source versions must be plainly marked as such,""",
    "zpl": "Zope Public License | ZPL-2.1",
}
