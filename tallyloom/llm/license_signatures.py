"""Hand-written license signatures: public names, identifiers and well-known license text.

A pattern is a regular expression over tokenized text, written in lowercase with one space between words, so
``CC BY-NC 4.0`` becomes ``cc by nc 4 0``. Angle brackets mark the prefilter keywords: every match contains one of them
as a whole word, and the pattern only runs on texts that do. If two signatures match the same span, the one listed
first takes precedence.
"""

import re
from typing import NamedTuple

# Priorities, lowest to highest. A denial has no label; it only suppresses the matches it overlaps.
FAMILY, NAME, WORDING, DENIAL = PRIORITIES = (1, 2, 3, 4)


class Signature(NamedTuple):
    label: str | None
    priority: int
    pattern: str

    def keywords(self) -> list[str]:
        return re.search(r"<([a-z0-9|]+)>", self.pattern)[1].split("|")

    def regex(self) -> str:
        return self.pattern.replace("<", "(").replace(">", ")")


def _build_signatures(
    priority: int, patterns_by_label: dict[str | None, list[str]]
) -> tuple[Signature, ...]:
    return tuple(
        Signature(label, priority, pattern)
        for label, patterns in patterns_by_label.items()
        for pattern in patterns
    )


_LICENSE = "licen[cs]e"
_VERSION = "(version |ver |v )?v?"
_OR_LATER = "(of the license )?or (at your option )?(any )?(later|newer|higher)"
_FSF = "(as published by the free software foundation )?(either )?"
_CC_VERSION = "( [1-4] [05])?"
_NC = "non ?commercial"
_SA = "share ?alike"
_ND = "no ?deriv(s|atives|ative works)"

# These three phrases are always reported, regardless of context.
BASE_PHRASES = _build_signatures(
    FAMILY,
    {
        "cc-by": ["<cc> by"],
        "gpl": ["general public <license>"],
        "reserved": ["all rights <reserved>"],
    },
)

_DENIAL_SIGNATURES = _build_signatures(
    DENIAL,
    {
        None: [
            rf"(not|never|no longer) <licensed|licenced> under( \w+){{1,5}}? ({_LICENSE}|[al]?gpl\w*|by)",
            r"(not|never|no longer) (released|distributed|available) under( \w+){1,5}? <license|licence|gpl>",
            "not (yet )?in the public <domain>",
            r"<incompatible> with( \w+){1,5}? (licen[cs]e|[al]?gpl\w*)",
        ]
    },
)

_WORDING_SIGNATURES = _build_signatures(
    WORDING,
    {
        "agpl-3.0": [
            "designed to ensure <cooperation> with the community in the case of network server software"
        ],
        "apache-2.0": [
            "you may not use this file except in <compliance> with the license",
            "licensed to the apache software foundation <asf> under one or more contributor license agreements",
            "terms and conditions for use <reproduction> and distribution",
        ],
        "artistic-1.0": [
            "the copyright holder maintains some <semblance> of artistic control"
        ],
        "beerware": ["you can buy me a <beer> in return"],
        "bsd": [
            "<redistribution> and use in source and binary forms with or without modification are permitted",
            "<redistributions> of source code must retain the above copyright notice",
            "<redistributions> in binary form must reproduce the above copyright notice",
        ],
        "bsd-3-clause": [
            "may be used to <endorse> or promote products derived from this software"
        ],
        "bsd-4-clause": [
            "all <advertising> materials mentioning features or use of this software must display"
        ],
        "bsl-1.0": [
            "solely in the form of machine <executable> object code generated by a source language processor"
        ],
        "cc0-1.0": ["has <waived> all copyright and related or neighbou?ring rights"],
        "gfdl": [
            "with no <invariant> sections no front cover texts and no back cover texts"
        ],
        "gpl-2.0": [
            "the <licenses> for most software are designed to take away your freedom"
        ],
        "gpl-3.0": [
            "is a free <copyleft> license for software and other kinds of works the licenses for most"
        ],
        "isc": [
            "use copy modify and( or)? <distribute> this software for any purpose with or without fee"
        ],
        "json": ["the software shall be used for good not <evil>"],
        "mit": [
            "permission is <hereby> granted free of charge to any person obtaining a copy of this software",
            "shall be included in all copies or <substantial> portions of the software",
        ],
        "mpl-2.0": ["if a copy of the <mpl> was not distributed with this file"],
        "ofl-1.1": ["to any person obtaining a copy of the <font> software"],
        "openssl": [
            "this product includes software developed by the <openssl> project"
        ],
        "postgresql": [
            "for any purpose without <fee> and without a written agreement is hereby granted"
        ],
        "proprietary": [
            "<unauthorized|unauthorised> (copying|reproduction|distribution) of this (file|work|software|document)",
            "no part of this (book|publication|work|document|website) may be <reproduced>",
            "may not be (published )?(broadcast )?(rewritten|copied|reproduced) or <redistributed|distributed>",
        ],
        "unlicense": [
            "this is free and <unencumbered> software released into the public domain"
        ],
        "zlib": [
            "the origin of this software must not be <misrepresented>",
            "altered source versions must be <plainly> marked as such",
        ],
    },
)

_NAME_SIGNATURES = _build_signatures(
    NAME,
    {
        "0bsd": ["<0bsd>", "(zero|0) clause <bsd>", "<bsd> zero clause"],
        "afl-3.0": [f"<academic> free {_LICENSE} {_VERSION}3( 0)?", "<afl> 3 0"],
        "agpl-3.0": [
            f"(gnu )?<affero> general public {_LICENSE} {_FSF}{_VERSION}3( 0)?( {_OR_LATER})?",
            f"<agpl> {_VERSION}3( 0)?",
            "<agplv3|agpl3>",
        ],
        "apache-1.1": [f"<apache> (software )?({_LICENSE} )?{_VERSION}1 1"],
        "apache-2.0": [
            f"<apache> (software )?{_LICENSE} {_VERSION}2( 0)?",
            f"<apache> {_VERSION}2( 0)? {_LICENSE}d?",
            f"({_LICENSE}|identifier|under|under the) <apache> 2 0",
            "<apache> org licenses license 2 0",
        ],
        "apsl-2.0": [f"<apple> public source {_LICENSE}", "<apsl> 2 0"],
        "artistic-2.0": [f"<artistic> ({_LICENSE} )?{_VERSION}2 0"],
        "beerware": ["<beerware>", f"<beer> ware {_LICENSE}"],
        "blueoak-1.0.0": [f"blue <oak> model {_LICENSE}", "<blueoak> 1 0 0"],
        "bsd-2-clause": [
            "<bsd> 2 clause",
            "(2|two) clause <bsd>",
            "simplified <bsd>",
            f"<freebsd> {_LICENSE}",
        ],
        "bsd-3-clause": [
            "<bsd> 3 clause",
            "(3|three) clause <bsd>",
            f"(new|modified|revised) <bsd> {_LICENSE}",
        ],
        "bsd-4-clause": [
            "<bsd> 4 clause",
            "(4|four) clause <bsd>",
            f"original <bsd> {_LICENSE}",
        ],
        "bsl-1.0": [
            f"<boost> software {_LICENSE}",
            "<bsl> 1 0",
            "<boost> org license 1 0",
        ],
        "busl-1.1": ["business source <license|licence>", "<busl> 1 1"],
        "cc-by-nc-nd": [
            f"<cc> by nc nd{_CC_VERSION}",
            f"(creative commons )?<attribution> {_NC} {_ND}",
            "<creativecommons> org licenses by nc nd",
        ],
        "cc-by-nc-sa": [
            f"<cc> by nc sa{_CC_VERSION}",
            f"(creative commons )?<attribution> {_NC} {_SA}",
            "<creativecommons> org licenses by nc sa",
        ],
        "cc-by-nc": [
            f"<cc> by nc{_CC_VERSION}",
            f"(creative commons )?<attribution> {_NC}",
            "<creativecommons> org licenses by nc",
            "<namensnennung> nicht ?kommerziell",
            "<attribution> pas d utilisation commerciale",
            "(atribución|reconocimiento) <nocomercial>",
        ],
        "cc-by-nd": [
            f"<cc> by nd{_CC_VERSION}",
            f"(creative commons )?<attribution> {_ND}",
            "<creativecommons> org licenses by nd",
            "<namensnennung> keine bearbeitung(en)?",
        ],
        "cc-by-sa": [
            f"<cc> by sa{_CC_VERSION}",
            f"(creative commons )?<attribution> {_SA}",
            "<creativecommons> org licenses by sa",
            "<namensnennung> weitergabe unter gleichen bedingungen",
            "<attribution> partage dans les mêmes conditions",
            "(atribución|reconocimiento) <compartirigual>",
        ],
        "cc-by": [
            "<cc> by [1-4] [05]",
            "creative commons <attribution>",
            "<creativecommons> org licenses by",
        ],
        "cc0-1.0": [
            "<cc0>( 1 0)?",
            "creative <commons> zero",
            "<creativecommons> org publicdomain zero",
        ],
        "cddl": [
            "common development and distribution <license|licence>",
            "<cddl> 1 [01]",
        ],
        "cdla-permissive": [
            "<cdla> permissive",
            f"community data {_LICENSE} agreement <permissive>",
        ],
        "cdla-sharing": [
            "<cdla> sharing",
            "community data <license|licence> agreement sharing",
        ],
        "cecill": [f"<cecill>( [bc])? ({_LICENSE}|[12] [01])", f"{_LICENSE} <cecill>"],
        "dl-de": ["<datenlizenz> deutschland", "<dl> de (by|zero) 2 0"],
        "ecl-2.0": [f"<educational> community {_LICENSE}", "<ecl> 2 0"],
        "elastic-2.0": [f"<elastic> {_LICENSE}", "<elv2>"],
        "epl-1.0": [f"<eclipse> public {_LICENSE} {_VERSION}1( 0)?", "<epl> (1 0|v10)"],
        "epl-2.0": [f"<eclipse> public {_LICENSE} {_VERSION}2( 0)?", "<epl> (2 0|v20)"],
        "etalab-2.0": ["licence <ouverte>", "<etalab> 2 0"],
        "eupl": [
            "european union public <license|licence>",
            f"<eupl> {_VERSION}1 [012]",
        ],
        "gfdl": [
            f"<gnu> free documentation {_LICENSE}",
            "<gfdl>",
            "<gnu> org licenses fdl",
        ],
        "gpl-2.0-or-later": [
            f"(gnu )?general public <license|licence> {_FSF}{_VERSION}2( 0)? {_OR_LATER}",
            f"<gpl> {_VERSION}2( 0)? {_OR_LATER}",
            f"<gplv2|gpl2> {_OR_LATER}",
        ],
        "gpl-3.0-or-later": [
            f"(gnu )?general public <license|licence> {_FSF}{_VERSION}3( 0)? {_OR_LATER}",
            f"<gpl> {_VERSION}3( 0)? {_OR_LATER}",
            f"<gplv3|gpl3> {_OR_LATER}",
        ],
        "gpl-1.0": [
            f"(gnu )?general public <license|licence> {_FSF}{_VERSION}1( 0)?",
            "<gpl> 1 0",
        ],
        "gpl-2.0": [
            f"(gnu )?general public <license|licence> {_FSF}{_VERSION}2( 0)?",
            f"<gpl> {_VERSION}2( 0)?",
            "<gplv2|gpl2>",
        ],
        "gpl-3.0": [
            f"(gnu )?general public <license|licence> {_FSF}{_VERSION}3( 0)?",
            f"<gpl> {_VERSION}3( 0)?",
            "<gplv3|gpl3>",
        ],
        "isc": [f"<isc> {_LICENSE}", f"{_LICENSE}( identifier)? <isc>"],
        "lgpl-2.0": [
            f"(gnu )?<library> general public {_LICENSE} {_FSF}{_VERSION}2( 0)?( {_OR_LATER})?",
            "<lgpl> 2 0",
        ],
        "lgpl-2.1": [
            f"(gnu )?<lesser> general public {_LICENSE} {_FSF}{_VERSION}2( 1)?( {_OR_LATER})?",
            f"<lgpl> {_VERSION}2 1",
            "<lgplv2|lgpl2> 1",
        ],
        "lgpl-3.0": [
            f"(gnu )?<lesser> general public {_LICENSE} {_FSF}{_VERSION}3( 0)?( {_OR_LATER})?",
            f"<lgpl> {_VERSION}3( 0)?",
            "<lgplv3|lgpl3>",
        ],
        "lppl": [f"<latex> project public {_LICENSE}", "<lppl> 1 3[abc]?"],
        "mit-0": ["mit no <attribution>", "(license )?<identifier> mit 0"],
        "mit": [
            "mit( style)? <license|licence|licensed|licenced>",
            "<license|licence>( identifier)? mit",
            "<licensed|licenced|released> under( the)? mit",
            "<opensource> org licenses? mit",
            f"<expat> {_LICENSE}",
            "mit <lizenz> (veröffentlicht|lizenziert)",
            "<licencia> mit",
        ],
        "mpl-1.1": [
            f"<mozilla> public {_LICENSE} {_VERSION}1 1",
            f"<mpl> {_VERSION}1 1",
        ],
        "mpl-2.0": [
            f"<mozilla> public {_LICENSE} {_VERSION}2( 0)?",
            f"<mpl> {_VERSION}2( 0)?",
        ],
        "ms-pl": [f"<microsoft> public {_LICENSE}", "<identifier> ms pl"],
        "ms-rl": [f"microsoft <reciprocal> {_LICENSE}", "<identifier> ms rl"],
        "mulanpsl-2.0": [
            "<mulan> (psl|permissive software licen[cs]e)",
            "<mulanpsl> 2 0",
        ],
        "ncsa": [f"<ncsa> open source {_LICENSE}"],
        "odbl-1.0": ["open database <license|licence>", "<odbl>"],
        "odc-by-1.0": [f"open data commons <attribution> {_LICENSE}", "<odc> by"],
        "ofl-1.1": [f"open <font> {_LICENSE}", "<ofl> 1 1"],
        "ogl": ["open government <license|licence>", "<ogl> (uk|canada) [123] 0"],
        "openrail": ["<openrail>", "responsible ai <license|licence>"],
        "openssl": [f"<openssl> {_LICENSE}"],
        "osl-3.0": [f"open software <license|licence> {_VERSION}3( 0)?", "<osl> 3 0"],
        "pddl-1.0": [f"public domain <dedication> and {_LICENSE}", "<pddl> 1 0"],
        "php-3.01": [f"<php> {_LICENSE}"],
        "polyform": [
            "<polyform> (noncommercial|shield|small business|strict|perimeter|free trial)"
        ],
        "postgresql": [f"<postgresql> {_LICENSE}"],
        "psf-2.0": [f"<psf> ({_LICENSE}|2 0)"],
        "ruby": [f"<ruby> {_LICENSE}"],
        "sspl-1.0": ["server side public <license|licence>", "<sspl>"],
        "unicode": [f"<unicode>( inc)? {_LICENSE}", "<unicode> dfs 20(15|16)"],
        "unlicense": ["(the|identifier|license) <unlicense>", "<unlicense> org"],
        "upl-1.0": [f"universal <permissive> {_LICENSE}", "<upl> 1 0"],
        "w3c": [f"<w3c> (software|document)( and document)?( notice and)? {_LICENSE}"],
        "wtfpl": ["<wtfpl>"],
        "x11": [f"<x11> {_LICENSE}"],
        "zlib": [f"<zlib>( libpng)? {_LICENSE}", "identifier <zlib>"],
        "zpl": [f"<zope> public {_LICENSE}", "<zpl> 2 [01]"],
    },
)

_FAMILY_SIGNATURES = _build_signatures(
    FAMILY,
    {
        "agpl": [f"(gnu )?<affero> (gpl|general public {_LICENSE})", "<agpl>"],
        "apache": [f"<apache> (software )?{_LICENSE}d?"],
        "artistic": [f"<perl> artistic {_LICENSE}", "same terms as <perl> itself"],
        "bsd": [f"<bsd>( style)? {_LICENSE}d?", f"{_LICENSE} <bsd>"],
        "copyright": [
            r"<copyright>( c| ©)? (19|20)\d\d",
            "protected by <copyright>",
            "<copyrighted> (material|work)",
        ],
        "creative-commons": [
            f"creative <commons> {_LICENSE}",
            "(licence|licencia|lizenz) creative <commons>",
        ],
        "epl": [f"<eclipse> public {_LICENSE}"],
        "gpl": [
            "general public <licence>",
            "(gnu|under|under the) <gpl>",
            "licence publique générale <gnu>",
        ],
        "lgpl": [f"(gnu )?<lesser|library> general public {_LICENSE}", "(gnu )?<lgpl>"],
        "mpl": [f"<mozilla> public {_LICENSE}"],
        "no-training": [
            "(may|must|shall) not be used (for|to) <train|training> (ai|artificial intelligence|machine learning)",
            "text and data <mining> (is )?(prohibited|rights (are )?reserved)",
        ],
        "non-commercial": [
            "for (personal )?(and |or )?non <commercial> (use|purposes) only",
            "for <noncommercial|research|academic|educational> (use|purposes) only",
            "not for <commercial> use",
        ],
        "proprietary": [
            "<proprietary> and confidential",
            "confidential and <proprietary>",
            "end user <license|licence> agreement",
            "not for <redistribution>",
        ],
        "public-domain": [
            "(is|are|placed|released|dedicated) (in|into|to) the public <domain>",
            "public <domain> mark",
            "ist <gemeinfrei>",
        ],
        "reserved": [
            "alle rechte <vorbehalten>",
            "tous <droits> réservés",
            "todos los <derechos> reservados",
            "todos os <direitos> reservados",
            "tutti i <diritti> riservati",
            "alle rechten <voorbehouden>",
        ],
    },
)

SIGNATURES = (
    _DENIAL_SIGNATURES + _WORDING_SIGNATURES + _NAME_SIGNATURES + _FAMILY_SIGNATURES
)
